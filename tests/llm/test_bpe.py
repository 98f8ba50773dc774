"""Test byte-pair encoding and decoding against the ``tokenizers`` package."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketmile.llm.bpe import (
    WORD_TOKENIZER,
    BpeTokenizer,
    bpe_digests,
    decode,
    encode,
    tokenize_documents,
)
from marketmile.llm.pieces import encode_by_pieces, get_tokenizer_path
from marketmile.llm.token_store import BYTE_TOKENIZER
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    documents,
    sample_rows,
    write_corpus,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(name):
    texts = edge_case_texts()
    bpe = BpeTokenizer(get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    (ids,) = encode_by_pieces(pa.array(["skipped", *texts])[1:], bpe.encode_pieces)
    assert ids.to_pylist() == expected
    assert bpe.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


def test_digests_match_reference_including_edge_cases(spark, sample, tmp_path):
    rows = EDGE_CASE_ROWS + sample_rows(sample, 100)
    expected = []
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    for doc_id, text, _ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows_equal(bpe_digests(spark, write_corpus(tmp_path, rows)), expected)


def test_byte_level_round_trip_is_lossless(spark):
    bpe = BpeTokenizer(get_tokenizer_path(BYTE_TOKENIZER))
    decoded = documents(spark, EDGE_CASE_ROWS).select(decode(encode("text", bpe), bpe))
    assert_rows_equal(decoded, [(text or "",) for _, text, _ in EDGE_CASE_ROWS])
    invalid_ids = spark.createDataFrame(
        [(None,), ([-5, 64, None, 10**6],)], "ids array<long>"
    )
    assert_rows_equal(invalid_ids.select(decode("ids", bpe)), [("",), ("a",)])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS[:2], []])
def test_tokenization_preserves_input_columns(spark, rows):
    docs = documents(spark, rows)
    tokenized = tokenize_documents(
        docs, BpeTokenizer(get_tokenizer_path(WORD_TOKENIZER))
    ).collect()
    assert_rows_equal(
        [row[:-2] for row in tokenized], [(*row, [], 0, "") for row in docs.collect()]
    )


@pytest.mark.parametrize(
    "part, option", [("model", "ignore_merges"), ("pre_tokenizer", "add_prefix_space")]
)
def test_rejects_unsupported_tokenizer_options(tmp_path, part, option):
    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config[part][option] = True
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        BpeTokenizer(str(tmp_path / "changed.json"))
