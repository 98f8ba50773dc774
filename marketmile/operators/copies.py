"""Deduplication of streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key, assuming that rows with the same key are exact duplicates.

    In a streaming query, Spark shuffles every duplicate to the one task that holds its key. Each
    Arrow batch is deduplicated map-side first, so millions of duplicates cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )
