"""Mix sources to target weights with weighted fair queueing, using built-in Spark expressions.

Each source is a queue of its shuffled documents, repeated for each pass. A document's virtual
finish time is its queue's cumulative word count, itself included, divided by the source's target.
Sorting by that time interleaves the queues so that every prefix has the target proportions; the mix
is the prefix that fills the budget. Running sums are computed over evenly sized slices, so no task
has to process an entire source, and there can be as many sources as documents.

Ties in finish time are broken by source. Documents are never truncated, regardless of length. Other
columns pass through, and empty input produces an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import null_to_zero, total
from marketmile.llm.corpus import (
    ROW_KEY,
    read_table,
    row_key,
    deduplicate_by_row_key,
    unpack_row,
    words,
)
from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.operators.ordering import scan_slices, sort_into_slices
from marketmile.sources.scratch import checkpoint

WEIGHT_CYCLE = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_PASSES = 2

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for ``docs``. The plan itself stores no text.

    ``sizes`` has one row per document, ``targets`` one per source, and ``schedule`` one for each
    time a document is sampled.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, source size, source target and sampled word count."""
        sampled_words = self.schedule.groupBy("number").agg(
            F.sum("size").alias("taken")
        )
        rows = skew_join(
            self.sizes.join(sampled_words, "number", "left"), self.targets, "queue"
        )
        return rows.withColumn("taken", null_to_zero("taken")).select(
            "doc_id", "size", "source_size", "target", "taken", "queue.source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, once for each time they are sampled."""
        samples = self.schedule.select(ROW_KEY, "words_so_far")
        rows = skew_join(
            deduplicate_by_row_key(self.docs, self.sizes), samples, ROW_KEY
        )
        return unpack_row(rows.orderBy("words_so_far"))


def mix_sources(
    docs: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    budget_share: float = BUDGET_SHARE,
    max_passes: float = MAX_PASSES,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the word count of ``docs`` (``doc_id, source, text``).

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at
    ``max_passes`` times its source's size, and the excess is redistributed to the others by weight.
    Each source deviates from its target by less than the size of one of its documents.

    The mix depends only on row content and the seed. Null is treated as its own source, texts
    without words are never sampled, and duplicate rows are separate documents regardless of id.
    """
    sizes = checkpoint(
        docs.select(
            "doc_id",
            row_key(docs),
            # Wrap the source in a struct to make the join key null-safe.
            F.struct(F.col("source").cast("string").alias("source")).alias("queue"),
            F.size(words("text")).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    sources = _assign_source_weights(
        sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), weights
    )
    sources = checkpoint(
        sources.withColumn("cap", F.col("source_size") * float(max_passes))
    )
    total_words, total_weight = sources.agg(
        total("source_size"), total("weight")
    ).first()
    budget = budget_share * total_words

    uncapped_target = F.col("weight") * _compute_words_per_weight(
        sources, budget, total_weight
    )
    targets = materialize_lookup_table(
        sources.withColumn("target", F.least("cap", uncapped_target))
    )
    finish_times = _compute_virtual_finish_times(
        sizes, targets, math.ceil(max_passes), seed
    )
    interleaved = scan_slices(
        sort_into_slices(finish_times, "finish", "queue"),
        running_sums={"words_so_far": F.col("size")},
    )
    schedule = interleaved.where(F.col("words_so_far") <= budget)
    return MixPlan(
        docs, sizes, targets, schedule.select("number", ROW_KEY, "size", "words_so_far")
    )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("queue.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    sorted_sources = sort_into_slices(sources, source.asc_nulls_last())
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return scan_slices(sorted_sources, running_sums={"place": F.lit(1)}).select(
        *sources.columns,
        F.lit([float(value) for value in weights])[weight_index].alias("weight"),
    )


def _compute_words_per_weight(
    sources: DataFrame, budget: float, total_weight: float
) -> float:
    """Compute the words per unit of weight at which the capped targets sum to the budget.

    Uses water-filling: sources reach their caps in order of cap / weight. Each source gives an
    estimate that assumes all earlier sources are capped. The estimate is too low unless that
    assumption holds, so the result is the maximum.
    """
    weighted_sources = sources.where(F.col("weight") > 0)
    running_totals = scan_slices(
        sort_into_slices(weighted_sources, F.col("cap") / F.col("weight"), "queue"),
        running_sums={"caps": F.col("cap"), "weights": F.col("weight")},
    )
    remaining_words = budget - (F.col("caps") - F.col("cap"))
    remaining_weight = total_weight - (F.col("weights") - F.col("weight"))
    return running_totals.agg(
        null_to_zero(F.max(F.try_divide(remaining_words, remaining_weight)))
    ).first()[0]


def _compute_virtual_finish_times(
    sizes: DataFrame, targets: DataFrame, n_passes: int, seed: int
) -> DataFrame:
    doc_passes = (
        sizes.where(F.col("size") > 0)
        .drop("doc_id")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(n_passes))))
    )
    shuffle_key = F.xxhash64(F.lit(seed), "pass", ROW_KEY)
    queues = scan_slices(
        sort_into_slices(doc_passes, "queue", "pass", shuffle_key, "number"),
        ["queue"],
        running_sums={"queued": F.col("size")},
    )
    # Cut off each queue at its target, so it cannot consume budget left unused by other sources.
    queued_words = F.col("queued")
    finish_time = F.try_divide("queued", "target").alias("finish")
    return (
        skew_join(queues, targets, "queue")
        .where(
            (queued_words - F.col("size") < F.col("target"))
            & (queued_words <= F.col("cap"))
        )
        .select("number", ROW_KEY, "size", "queue", finish_time)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the default mix."""
    return mix_sources(read_table(spark, data_dir, "documents")).usage()
