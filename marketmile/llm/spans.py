"""Column helpers for detecting, counting and masking text spans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmile.functions.numbers import ColumnOrName, as_column
from marketmile.llm.arrays import iter_text_slices
from marketmile.llm.corpus import null_to_empty


class Span(NamedTuple):
    """A match between code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


SpanFinder = Callable[[str], list[Span]]


def span_column(finder: SpanFinder, text: ColumnOrName) -> Column:
    """Return the spans detected by ``finder`` as an array of structs. Null text counts as empty."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield pa.array(
                    [finder(doc) for doc in texts.to_pylist()], pa.list_(span_type)
                )

    return find_spans(null_to_empty(text))


def masked_column(finder: SpanFinder, text: ColumnOrName) -> Column:
    """Mask the detected spans in each text, preserving nulls.

    Only modified texts are serialized back from the Python worker.
    """

    @F.arrow_udf("string")
    def mask_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                matches = ((doc, finder(doc)) for doc in texts.to_pylist())
                yield pa.array(
                    [mask(doc, spans) if spans else None for doc, spans in matches],
                    "str",
                )

    return F.coalesce(mask_spans(null_to_empty(text)), as_column(text))


def mask(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def build_span_report(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's count per base kind, a hash of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(column: ColumnOrName) -> Column:
        entries = F.transform(
            column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans("found").alias("spans"),
    )
