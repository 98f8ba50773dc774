"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "row row_key key size count number group node block features suffix queue a.b".split()

_SYLLABLES = "ba ke li mo nu ra se ti vo zü ña the er ing".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, twelve per line. Deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def edge_case_texts() -> list[str]:
    """Generate tokenizer edge cases: random special characters and tokens, and very long words."""
    rng = random.Random(0)
    spaces = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ] + ["\u180e", "\u200b"]
    fragments = [
        *"   \n'sStd.,!19aae\u0301İΣß中\U0001f600\x00",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
    ]
    fragments = fragments * 3 + spaces
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["".join(map(chr, rng.choices(range(0xD800), k=20))) for _ in range(300)]
    texts += ["a" * length for length in (1, 2, 63, 64, 65, 66, 5001)]
    return texts + ["".join(random_text(seed, 100).split()) for seed in range(20)]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only, as ``bytes.split`` does."""
    return [word.decode() for word in (text or "").encode().split()]


def lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def make_document_rows(texts: Iterable[str | None], first_id: int = 100) -> list[tuple]:
    """Build ``(doc_id, text, source)`` rows with sequential ids."""
    return [
        (doc_id, text, f"src{doc_id % 3}")
        for doc_id, text in enumerate(texts, first_id)
    ]


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\v\f\r", "b"),
    (4, "One", None),
    (
        5,
        "no\u00a0break\u2003space \u0130stanbul \u039f\u0394\u039f\u03a3 \U0001f600 \x00\x1c",
        "é",
    ),
    (6, random_text(6, 30_000), "B"),
    (7, "x" * 20_000, "b"),
    (8, random_text(8, 40), "a"),
    (8, random_text(8, 40), "a"),
    (8, random_text(9, 40), None),
    (None, random_text(8, 40), "a"),
    (None, random_text(10, 40), "b"),
    (None, None, None),
    (-(2**63), random_text(11, 25), "a"),
]


def document_table(rows: Sequence[tuple]) -> pa.Table:
    """Convert ``(doc_id, text, source)`` rows to an Arrow table with the full document schema."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source,
            "n_chars": len(text) if text else None,
        }
        for doc_id, text, source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, source)`` rows and add ``CLASHING_COLUMNS``."""
    return with_clashing_columns(spark.createDataFrame(document_table(rows)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def write_corpus(corpus_dir: Path, rows: Sequence[tuple]) -> str:
    """Write ``(doc_id, text, source)`` rows as the ``documents`` table of a corpus."""
    pq.write_table(document_table(rows), corpus_dir / "documents.parquet")
    return str(corpus_dir)


def sample_rows(data_dir: str, count: int) -> list[tuple]:
    """Read the first ``count`` sample documents, offsetting ids past those in ``EDGE_CASE_ROWS``."""
    table = pq.read_table(f"{data_dir}/documents.parquet").slice(0, count)
    return [
        (row["doc_id"] + 1000, row["text"], row["source"]) for row in table.to_pylist()
    ]
