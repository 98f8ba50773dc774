"""Allow or block URLs using hand-written rules, falling back to gradient-boosted trees.

Classification uses only the URL, without truncation. Other columns pass through unchanged,
including nulls. Empty input returns no rows, and a model trained without labels allows everything.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmile.functions.numbers import ColumnOrName, named, null_to_zero, safe_divide
from marketmile.llm.corpus import ROW, null_to_empty, unpack_row, pack_row
from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.sources.scratch import checkpoint

MAX_TRAINING_URLS = 200_000
_TRAINING_TASKS = 4
# Pseudo-count for smoothing each suffix's block rate toward the overall rate.
_PRIOR_URLS = 20
# Sampling prefilters to twice the sample size plus this margin, so it is unlikely to fall short.
_SPARE_URLS = 1000


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z.

    Returns an empty string if there is no ``://``.
    """
    host = F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def find_longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return the longest matching rule as a struct of ``rule`` and ``verdict``, or null if none.

    The rule ``example.org/es/`` matches that host and its subdomains, for paths that start with
    ``/es/``. Ties are broken in favour of the longer host.
    """
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        domain, slash, prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + prefix
        )
        rule_struct = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        best_match = best_match.when(is_match, rule_struct)
    return best_match


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits, or 0 for empty text."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - safe_divide(
            F.length(F.replace(text, character)), F.length(text)
        )
        return acc - null_to_zero(probability * F.log2(probability))

    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )


def extract_lexical_features(
    url: Column, host: Column, path: Column
) -> dict[str, Column]:
    """Return the lexical features of a URL as non-null numeric columns."""

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": null_to_zero(
            safe_divide(count_matches(url, "[0-9]"), F.length(url))
        ),
        "host_digit_ratio": null_to_zero(
            safe_divide(count_matches(host, "[0-9]"), F.length(host))
        ),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": F.length(query),
        "escapes": count_matches(url, "%"),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]+)$", 1)),
    }


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees trained on lexical features and host suffix statistics.

    ``trees`` is None if the labels had fewer than two classes; every URL then scores ``block_rate``.
    """

    suffixes: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None


def train_url_model(
    labelled: DataFrame,
    max_training_urls: int = MAX_TRAINING_URLS,
    num_trees: int = 12,
    max_depth: int = 3,
) -> UrlModel:
    """Train a model on the ``url`` and ``blocked`` columns, ignoring rows where either is null.

    Suffix statistics use all rows. The trees are fitted on at most ``max_training_urls`` distinct
    rows, sampled by hash so that training is deterministic.
    """
    examples = labelled.select(
        "url", F.col("blocked").cast("int").alias("label")
    ).dropna()
    counts = F.count("*").alias("suffix_urls"), F.sum("label").alias("suffix_blocked")
    suffix_stats = materialize_lookup_table(
        _with_url_parts(examples).groupBy("suffix").agg(*counts)
    )
    block_rate = suffix_stats.agg(
        null_to_zero(safe_divide(F.sum("suffix_blocked"), F.sum("suffix_urls")))
    ).first()[0]

    sample = checkpoint(
        _with_features(
            _with_url_parts(sample_urls(examples, max_training_urls)),
            suffix_stats,
            block_rate,
        )
        .repartition(_TRAINING_TASKS, "url")
        .sortWithinPartitions("url", "label")
        .select("features", "label")
        .coalesce(_TRAINING_TASKS)
    )
    if not sample.agg(F.min("label") < F.max("label")).first()[0]:
        return UrlModel(suffix_stats, block_rate, None)
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    )
    return UrlModel(suffix_stats, block_rate, classifier.fit(sample))


def sample_urls(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows with the smallest ``url`` hashes.

    Hashes too large to qualify are filtered out during the scan. Otherwise every URL would be
    shuffled, and the top ``size`` rows of every partition would be merged in a single task.
    """
    url_hash = F.xxhash64("url")
    n_urls = df.agg(F.approx_count_distinct("url")).first()[0]
    fraction = (2 * size + _SPARE_URLS) / max(n_urls, 1)
    candidates = df.where(url_hash / 2.0**64 + 0.5 <= fraction)
    return candidates.distinct().orderBy(url_hash, *map(named, df.columns)).limit(size)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row.

    ``rules`` maps a host and path to "allow" or "block". If no rule matches, ``rule`` is null and
    the URL is blocked if its probability exceeds ``threshold``. A null ``url`` is treated as empty,
    and duplicate rows are preserved.
    """
    parsed_urls = _with_url_parts(
        pages.select(pack_row(pages), null_to_empty("url").alias("url"))
    )
    if model.trees is None:
        scored = parsed_urls
        probability = F.lit(model.block_rate)
    else:
        scored = model.trees.transform(
            _with_features(parsed_urls, model.suffixes, model.block_rate)
        )
        probability = vector_to_array(F.col("probability"))[1]
    matched_rule = find_longest_matching_rule(F.col("host"), F.col("path"), rules)
    predicted = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    classified = scored.select(
        ROW,
        "host",
        "path",
        matched_rule.alias("fit"),
        probability.alias("block_probability"),
    ).withColumns(
        {"rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", predicted)}
    )
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "block_probability"
    )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    parsed_urls = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed_urls.withColumn(
        "suffix", F.regexp_extract("host", r"\.([a-z][^.:]*)\.?(:\d*)?$", 1)
    )


def _with_features(
    parsed_urls: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    url_count = null_to_zero("suffix_urls")
    blocked_count = null_to_zero("suffix_blocked")
    features = [
        *extract_lexical_features(F.col("url"), F.col("host"), F.col("path")).values(),
        F.length("suffix"),
        F.log1p(url_count),
        (blocked_count + _PRIOR_URLS * block_rate) / (url_count + _PRIOR_URLS),
    ]
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return skew_join(parsed_urls, suffix_stats, "suffix", "left").withColumn(
        "features", vector
    )
