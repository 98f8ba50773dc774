"""Test variable-byte encoding and lossless round trips through the token store."""

import json
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from marketmile.llm import varbyte
from marketmile.llm.bpe import WORD_TOKENIZER
from marketmile.llm.pieces import encode_by_pieces, get_tokenizer_path
from marketmile.llm.token_store import (
    BYTE_TOKENIZER,
    RANKS_FILE,
    make_piece_encoder,
    read_shard,
    read_token_store,
    token_store_digests,
    write_token_store,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    documents,
    sample_rows,
    write_corpus,
)
from tests.support import assert_rows_equal


def expected_token_ids(rows, eos_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id])
        for doc_id, text, _ in rows
    ]


def test_control_bytes_precede_data_bytes():
    encoded = varbyte.pack(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert list(encoded) == [0b11100100, 0, *range(1, 12), 0, 0, 0]


@pytest.mark.parametrize("count", range(10))
def test_varbyte_round_trip(count):
    values = np.array(
        [255, 0, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 10]
    )[:count]
    assert varbyte.unpack(varbyte.pack(values), count).tolist() == values.tolist()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_piecewise_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = edge_case_texts()
    (ids,) = encode_by_pieces(pa.array(texts), make_piece_encoder(tokenizer))
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [0, 200])
def test_digests_match_reference_tokenizer(spark, sample, tmp_path, count):
    rows = sample_rows(sample, count)
    expected = []
    offset = 0
    for doc_id, ids in sorted(expected_token_ids(rows, 2)):
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert_rows_equal(
        token_store_digests(spark, write_corpus(tmp_path, rows[::-1])), expected
    )


def test_store_round_trips_edge_case_rows(spark, tmp_path):
    store_dir = tmp_path / "store"
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = expected_token_ids(EDGE_CASE_ROWS, 70_000)
    write_token_store(docs, str(store_dir), get_tokenizer_path(BYTE_TOKENIZER), 70_000)
    records = read_token_store(spark, str(store_dir)).orderBy("start").collect()
    assert_rows_equal([(row.doc_id, row.token_ids) for row in records], expected)
    assert [row.doc_id for row in records] == [
        -(2**63),
        *range(1, 9),
        8,
        8,
        None,
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in records[:-1]] == [
        row.start for row in records[1:]
    ]

    ids_by_rank = np.array(json.loads((store_dir / RANKS_FILE).read_text()))
    counts = Counter(token for _, ids in expected for token in ids)
    assert (np.diff([counts[token] for token in ids_by_rank]) <= 0).all()
    shard_records = [
        (doc_id, ids.tolist())
        for shard in sorted(store_dir.glob("shards/part-*"))
        for doc_id, ids in read_shard(shard.read_bytes(), ids_by_rank)
    ]
    assert shard_records == [(row.doc_id, row.token_ids) for row in records]

    with pytest.raises(ValueError, match="cut short"):
        list(
            read_shard(
                next(store_dir.glob("shards/part-*")).read_bytes()[:-2], ids_by_rank
            )
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs, str(store_dir), get_tokenizer_path(BYTE_TOKENIZER), 2)
