"""Exact n-gram Jaccard self-join using prefix filtering under several global token orderings.

1. A fixed-size table of shingle counts defines the first ordering, with frequent shingles last.
   Each text's prefix is extended by a margin, so that similar texts share many prefix tokens.
2. Exact counts of those tokens define the second ordering. Each text drops as many of its most
   frequent tokens as the margin allows, which removes phrases shared by unrelated texts.
3. Texts that share a token under both orderings are grouped into *neighbourhoods*: all texts with a
   token are assigned to one of them, the hub. Every similar pair shares some neighbourhood.
4. Neighbourhoods are packed or split into *cells* of bounded size. Each cell intersects the filters
   of three orderings and verifies the remaining candidates on the full sets (``shingles.Cell``).

Exact duplicates are processed once, and candidate pairs are never materialized as rows. A large
group of near duplicates is first connected tile by tile, so that only texts outside the group are
compared with all of its tiles.

Texts are never truncated, and the similarity threshold is inclusive. Columns other than the id and
the text are only used as tie-breakers. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketmile.functions.numbers import ColumnOrName, total
from marketmile.llm.arrays import lengths_to_offsets
from marketmile.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    null_to_empty,
    read_table,
    row_key,
    deduplicate_by_row_key,
    unpack_row,
)
from marketmile.llm.shingles import (
    HASH_BITS,
    Cell,
    Similarity,
    compute_frequency_levels,
    iter_shingle_sets,
)
from marketmile.operators.graph import connected_components
from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.sources.scratch import checkpoint

_STRIPES = 256
# The prefix margin, as a fraction of the overlap a text needs to reach the similarity threshold.
_MARGIN = 1 / 8
# Fixed weight added to each text's shingle count, so the number of texts per cell is bounded too.
_TEXT_WEIGHT = 500


@dataclass(frozen=True)
class JoinOptions:
    """The similarity criterion, plus two tuning parameters that affect only performance.

    More ``counters`` (a multiple of 256) distinguish rarer boilerplate from unique text, which
    keeps neighbourhoods small. A cell holds about two tiles of ``tile_shingles`` shingles each.
    """

    similarity: Similarity = Similarity()
    counters: int = 1 << 20
    tile_shingles: int = 300_000


def fingerprint(text: ColumnOrName) -> Column:
    """Return the MD5 hash that identifies exact duplicates, or null if the text has no words."""
    return F.when(null_to_empty(text).rlike(WORD_PATTERN), F.md5(null_to_empty(text)))


def shingle_count(text: ColumnOrName, similarity: Similarity = Similarity()) -> Column:
    """Return the number of distinct shingles in a text, or 0 if it is null or has no words."""

    @F.arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(len, iter_shingle_sets(texts, similarity.words)), pa.int64()
        )

    return count_shingles(null_to_empty(text))


def find_similar_pairs(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return all similar pairs of distinct texts as fingerprints ``a < b`` with ``similarity``.

    The number of pairs is quadratic in the size of a near-duplicate group.
    ``find_near_duplicate_groups`` avoids enumerating them.
    """
    join = _SimilarityJoin(docs, options)
    return join.links(join.all_cells(join.members), spanning=False).distinct()


def count_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the match count ``n_links`` for each input row.

    ``pairs`` is the output of ``find_similar_pairs``. A row matches its own exact duplicates and
    all duplicates of each similar text. Matches are counted without enumerating row pairs.
    """
    rows = checkpoint(docs.select("doc_id", fingerprint("text").alias("fingerprint")))
    copy_counts = rows.groupBy("fingerprint").agg(F.count("*").alias("n_links"))
    edges = pairs.select(F.stack(F.lit(2), "a", "b", "b", "a")).toDF(
        "other", "fingerprint"
    )
    near_counts = skew_join(edges, copy_counts, "fingerprint").select(
        "other", "n_links"
    )
    exact_counts = copy_counts.withColumn("n_links", F.col("n_links") - 1)
    link_counts = (
        exact_counts.union(near_counts)
        .groupBy("fingerprint")
        .agg(F.sum("n_links").alias("n_links"))
    )
    with_counts = skew_join(rows, link_counts, "fingerprint", "left").fillna(
        {"n_links": 0}
    )
    return with_counts.select("doc_id", "fingerprint", "n_links")


def find_near_duplicate_groups(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and the minimum id in its connected component.

    A text that is null or has no words matches nothing, so its ``component_id`` is its own id.
    Rows with duplicate or null ids are treated as ordinary documents; the minimum ignores nulls.
    """
    n_shingles = shingle_count("text", options.similarity).alias("n_shingles")
    rows = _with_duplicate_groups(docs, options, n_shingles)
    component_ids = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return skew_join(rows, component_ids, "group").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged, breaking ties by row content.

    Rows without words are deduplicated only if they are equal in every column.
    """
    rows = _with_duplicate_groups(docs, options)
    precedence = F.struct(F.isnull("doc_id"), "doc_id", ROW_KEY)
    keys_to_keep = rows.groupBy("group").agg(F.min(precedence)[ROW_KEY].alias(ROW_KEY))
    keys_to_drop = materialize_lookup_table(
        rows.select(ROW_KEY).subtract(keys_to_keep.select(ROW_KEY))
    )
    return unpack_row(
        deduplicate_by_row_key(docs, rows).join(keys_to_drop, ROW_KEY, "anti")
    )


def _with_duplicate_groups(
    docs: DataFrame, options: JoinOptions, *extra_cols: Column
) -> DataFrame:
    join = _SimilarityJoin(docs, options)
    members, known_edges = join.members, None
    precluster_cells = join.crowd_cells()
    if not precluster_cells.isEmpty():
        known_edges = connected_components(
            join.links(precluster_cells).select("a", "b")
        ).toDF("a", "b")
        clustered_texts = join.texts.join(
            known_edges, F.col("fingerprint") == F.col("a")
        )
        groups = clustered_texts.select("key", F.xxhash64("b").alias("crowd"))
        members = skew_join(members, groups, "key", "left")
        members = checkpoint(members.withColumn("group", F.coalesce("crowd", "group")))
    edges = join.links(join.all_cells(members)).select("a", "b")
    components = connected_components(
        edges if known_edges is None else edges.union(known_edges)
    )

    rows = docs.select(
        "doc_id", row_key(docs), fingerprint("text").alias("node"), *extra_cols
    )
    labelled = skew_join(rows, components, "node", "left")
    group = F.coalesce("component", "node", ROW_KEY)
    return checkpoint(labelled.withColumn("group", group).drop("node", "component"))


class _SimilarityJoin:
    """Candidate neighbourhoods for a corpus self-join, and the texts they contain.

    ``members`` has one row per ``hub`` and text, with the text's hash ``key``, its ``weight``, and
    the ``group`` of texts it is known to be connected to. Each text starts in its own group.
    """

    def __init__(self, docs: DataFrame, options: JoinOptions):
        self._similarity = options.similarity
        self._tile = options.tile_shingles
        text = null_to_empty("text")
        keyed_texts = docs.select(F.xxhash64(text).alias("key"), text.alias("text"))
        self._levels = compute_frequency_levels(
            _count_shingle_frequencies(keyed_texts.select("text"), options)
        )
        postings = checkpoint(self._second_prefixes(self._first_prefixes(keyed_texts)))
        self.members = checkpoint(self._neighbourhoods(postings))

        candidates = keyed_texts.join(
            materialize_lookup_table(self.members.select("key").distinct()),
            "key",
            "semi",
        )
        candidates = candidates.withColumn("fingerprint", fingerprint("text"))
        self.texts = checkpoint(candidates.dropDuplicates(["fingerprint"]))

    def _first_prefixes(self, keyed_texts: DataFrame) -> DataFrame:
        """Build prefix postings; margin m covers the first m + 1 tokens shared with any match."""
        similarity = self._similarity
        levels = self._levels

        def extract_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, first_indices = np.unique(
                    batch["key"].to_numpy(), return_index=True
                )
                sizes, prefixes = [], []
                for tokens in iter_shingle_sets(
                    batch["text"].take(first_indices), similarity.words, levels
                ):
                    sizes.append(len(tokens))
                    margin = int(len(tokens) * similarity.percent * _MARGIN / 100)
                    prefixes.append(
                        tokens[: similarity.prefix_length(len(tokens)) + margin].copy()
                    )
                offsets = lengths_to_offsets(
                    [len(prefix) for prefix in prefixes]
                ).astype(np.int32)
                prefix_array = pa.ListArray.from_arrays(
                    offsets, np.concatenate(prefixes)
                )
                yield pa.record_batch(
                    {"key": keys, "size": sizes, "prefix": prefix_array}
                )

        return keyed_texts.mapInArrow(
            extract_prefixes, "key long, size long, prefix array<long>"
        ).select("key", "size", F.posexplode("prefix").alias("position", "token"))

    def _second_prefixes(self, postings: DataFrame) -> DataFrame:
        """Return each text's shared tokens, minus the most frequent, and first shared position."""
        # Tokens that are frequent in the first ordering stay last, and are salted to avoid skew.
        key = F.col("key")
        is_frequent = F.col("token") >= 1 << HASH_BITS
        postings = postings.withColumn("apart", F.when(is_frequent, key).otherwise(0))
        token_window = Window.partitionBy("token", "apart").orderBy(key)
        full_window = token_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_shared = is_frequent | (
            F.min(key).over(full_window) != F.max(key).over(full_window)
        )
        is_duplicate = F.lag(key).over(token_window).eqNullSafe(key)
        shared = postings.withColumn("stays", is_shared & ~is_duplicate).where("stays")
        shared = shared.withColumn("holders", F.count("*").over(full_window))

        # Use the margin of the smallest text that could match this one.
        percent = self._similarity.percent
        min_margin = F.floor(
            F.ceil(F.col("size") * percent / 100) * percent * _MARGIN / 100
        )
        text_window = Window.partitionBy(key)
        frequency_window = text_window.orderBy(
            F.when(~is_frequent, -F.col("holders")), F.desc("token")
        )
        window_cols = {
            "place": F.row_number().over(frequency_window),
            "position": F.min("position").over(text_window),
        }
        pruned = shared.withColumns(window_cols).where(F.col("place") > min_margin)
        return pruned.select("key", "size", "position", "token")

    def _neighbourhoods(self, postings: DataFrame) -> DataFrame:
        hubs = postings.groupBy("token").agg(
            F.min("key").alias("hub"), F.max("key").alias("last")
        )
        with_hub = skew_join(
            postings, hubs.where(F.col("hub") != F.col("last")), "token"
        )
        members = with_hub.select("hub", "key", "size", "position").distinct()
        min_sizes = members.groupBy("hub").agg(F.min("size").alias("smallest"))
        # Positional filter: tokens before a text's first shared token occur in none of its matches.
        size = F.col("size")
        can_match = self._similarity.links(
            size - F.col("position"), size, F.col("smallest")
        )
        members = skew_join(members, min_sizes, "hub").where(can_match)
        weight = (size + _TEXT_WEIGHT).alias("weight")
        return members.select("hub", "key", F.col("key").alias("group"), weight)

    def crowd_cells(self) -> DataFrame:
        """Build cells that pre-cluster most of each large near-duplicate group at linear cost.

        A text in any neighbourhood too large for one cell is hashed into two tiles of one such
        neighbourhood.
        """
        tile_counts = self.members.groupBy("hub").agg(
            self._tiles(F.sum("weight")).alias("tiles")
        )
        oversized = skew_join(
            self.members, tile_counts.where(F.col("tiles") > 2), "hub"
        )
        primary_hubs = oversized.groupBy("key").agg(
            F.min(F.struct("hub", "tiles")).alias("home")
        )
        cells = [
            F.xxhash64("home.hub", salt, F.pmod(F.xxhash64("key", salt), "home.tiles"))
            for salt in map(F.lit, range(2))
        ]
        cell = F.explode(F.array(*cells)).alias("cell")
        return checkpoint(primary_hubs.select("key", F.col("key").alias("group"), cell))

    def all_cells(self, members: DataFrame) -> DataFrame:
        """Assign texts to cells so that every cross-group pair in a neighbourhood shares a cell."""
        group_weights = members.groupBy("hub", "group").agg(
            F.sum("weight").alias("weight")
        )
        multi_group_hubs = checkpoint(
            group_weights.groupBy("hub")
            .agg(
                F.sum("weight").alias("all"),
                F.max(F.struct("weight", "group")).alias("main"),
            )
            .where(F.col("all") > F.col("main.weight"))
        )
        is_small = self._tiles(F.col("all")) <= 2
        n_shared_cells = (
            multi_group_hubs.where(is_small).agg(total("all")).first()[0] // self._tile
            + 1
        )

        # Tiles outside the largest group are numbered from 0 and paired with all other tiles.
        # The largest group's tiles are numbered after them.
        n_other_tiles = self._tiles(F.col("all") - F.col("main.weight"))
        n_main_tiles = self._tiles(F.col("main.weight"))
        in_main = F.col("group") == F.col("main.group")
        member_hash = F.xxhash64("key", "hub")
        tile = F.when(
            in_main, n_other_tiles + F.pmod(member_hash, n_main_tiles)
        ).otherwise(F.pmod(member_hash, n_other_tiles))
        paired_tiles = F.sequence(
            F.lit(0),
            F.when(in_main, n_other_tiles).otherwise(n_other_tiles + n_main_tiles) - 1,
        )
        pair_cells = F.transform(
            F.array_remove(paired_tiles, tile),
            lambda other: F.xxhash64(
                "hub", F.least(tile, other), F.greatest(tile, other)
            ),
        )
        cells = F.when(
            is_small, F.array(F.pmod("hub", F.lit(n_shared_cells)))
        ).otherwise(pair_cells)
        hub_members = skew_join(members, multi_group_hubs, "hub")
        return hub_members.select(
            "key", "group", F.explode(cells).alias("cell")
        ).distinct()

    def links(self, cells: DataFrame, spanning: bool = True) -> DataFrame:
        """Return each cell's similar pairs; if ``spanning``, only enough to keep connectivity."""
        similarity = self._similarity
        levels = self._levels
        schema = pa.schema(
            {"a": pa.string(), "b": pa.string(), "similarity": pa.float64()}
        )

        def join_cell(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("fingerprint")
            shingle_sets = list(
                iter_shingle_sets(
                    rows["text"].combine_chunks(), similarity.words, levels
                )
            )
            matches = Cell(shingle_sets, similarity).links(
                rows["group"].to_numpy() if spanning else None
            )
            fingerprints = rows["fingerprint"].to_pylist()
            pairs = [
                {"a": fingerprints[a], "b": fingerprints[b], "similarity": score}
                for a, b, score in matches
            ]
            return pa.Table.from_pylist(pairs, schema)

        cell_texts = skew_join(self.texts, materialize_lookup_table(cells), "key").drop(
            "key"
        )
        return cell_texts.groupBy("cell").applyInArrow(
            join_cell, from_arrow_schema(schema)
        )

    def _tiles(self, weight: Column) -> Column:
        return F.ceil(weight / self._tile)


def _count_shingle_frequencies(texts: DataFrame, options: JoinOptions) -> np.ndarray:
    """Count, for each hash bucket, the texts with at least one shingle in that bucket."""
    n_buckets = options.counters
    ngram_size = options.similarity.words

    def to_stripe_batch(stripe_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"stripe": stripe_ids, "counts": np.split(counts, len(stripe_ids))}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for tokens in iter_shingle_sets(batch["text"], ngram_size):
                counts[tokens % n_buckets] += 1
        if counts.any():
            yield to_stripe_batch(np.arange(_STRIPES), counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = 0
        for batch in batches:
            counts += (
                batch["counts"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield to_stripe_batch(batch["stripe"].to_numpy()[:1], counts)

    schema = "stripe long, counts array<long>"
    stripe_totals = (
        texts.mapInArrow(count_partition, schema)
        .groupBy("stripe")
        .applyInArrow(merge_counts, schema)
    )
    counts = (
        stripe_totals.toArrow()
        .sort_by("stripe")["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    return counts if len(counts) else np.zeros(n_buckets, np.int64)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and group at a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
