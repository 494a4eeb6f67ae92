"""Allow or block URLs by rule, falling back to boosted trees on lexical features when no rule matches.

Feature extraction, training and scoring use only built-in functions, and the classified rows are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from gleanery.llm.boosting import BoostedTrees, fit_trees
from gleanery.llm.frames import pack_columns, unpack_columns
from gleanery.llm.text import ascii_lower, null_to_empty
from gleanery.sources.folders import scratch_table

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ENTROPY_SQL = """aggregate(
    transform(array_distinct(split(url, '')), c -> (length(url) - length(replace(url, c))) / length(url)),
    0D, (total, share) -> total - share * log2(share))"""
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "entropy": f"IF(url = '', 0, {_ENTROPY_SQL})",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+')",
}
_SUFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "subdomain": "substring_index(host, '.', -3)",
    "file_type": "regexp_extract(path, '[.][^./]*$', 0)",
}
_FEATURES = [
    *_LEXICAL_FEATURES,
    *(f"{suffix}_{stat}" for suffix in _SUFFIXES for stat in ("blocked", "share")),
]
_N_FOLDS = 5


class Rule(NamedTuple):
    """Matches URLs on ``host`` (lowercase) or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and per-suffix counts (suffix, n, n_blocked) from the ``n_examples`` training URLs."""

    trees: BoostedTrees
    suffix_counts: DataFrame
    n_examples: int
    blocked_share: float


def apply_rules(df: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (both null if none matches).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path continues up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties in length go to the first rule.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    with_match = pack_columns(df, **_parse_url_parts(url)).withColumn(
        "fit", coalesce(*rule_matches, lit(None).cast("array<string>"))
    )
    return unpack_columns(
        with_match.selectExpr("*", "fit[0] AS rule", "fit[1] AS verdict"),
        "host",
        "path",
        "rule",
        "verdict",
    )


def fit_url_model(
    examples: DataFrame, *, max_examples: int = 100_000, **tree_options
) -> UrlModel:
    """Train on labelled URLs (url, verdict), sampling at most ``max_examples`` distinct URLs by hash.

    Rows with a null URL or a verdict other than allow or block are ignored. A URL with conflicting verdicts is treated
    as blocked. Class weights are balanced. If only one class is present, the model predicts it for every URL.
    Other columns are ignored. ``tree_options`` are passed to `fit_trees`.
    """
    labelled = examples.filter("url IS NOT NULL AND verdict IN ('allow', 'block')")
    deduplicated = scratch_table(
        labelled.groupBy("url").agg(expr("bool_or(verdict = 'block') AS label"))
    )
    n_distinct = deduplicated.count()
    # Pre-filter by hash so that the limit collects fewer rows from each partition.
    hash_bucket = pmod(xxhash64("url"), lit(max(n_distinct, 1)))
    sampled_urls = (
        deduplicated.filter(hash_bucket < max_examples)
        .orderBy(hash_bucket, "url")
        .limit(max_examples)
    )
    url_parts = [column.alias(name) for name, column in _parse_url_parts("url").items()]
    sample = scratch_table(
        sampled_urls.select(
            "label", expr(f"pmod(hash(url), {_N_FOLDS}) AS fold"), *url_parts
        )
    )
    n_examples, blocked_share = sample.selectExpr(
        "count(*)", "zeroifnull(avg(int(label)))"
    ).first()

    suffixes = sample.select(
        "label", "fold", explode(array(*map(_suffix_key, _SUFFIXES))).alias("suffix")
    )
    count_exprs = count("*").alias("n"), count_if("label").alias("n_blocked")
    # Use out-of-fold statistics for each training URL to prevent target leakage.
    for_other_folds = suffixes.withColumn(
        "fold", expr(f"explode(array_remove(sequence(0, {_N_FOLDS - 1}), fold))")
    )
    out_of_fold_counts = scratch_table(
        for_other_folds.groupBy("suffix", "fold").agg(*count_exprs)
    )
    features = _with_features(
        sample, out_of_fold_counts, n_examples * (1 - 1 / _N_FOLDS), blocked_share
    )
    if 0 < blocked_share < 1:
        tree_options.setdefault(
            "class_weights", (0.5 / (1 - blocked_share), 0.5 / blocked_share)
        )
    trees = fit_trees(features, _FEATURES, **tree_options)
    return UrlModel(
        trees,
        scratch_table(suffixes.groupBy("suffix").agg(*count_exprs)),
        n_examples,
        blocked_share,
    )


def classify_urls(
    df: DataFrame, rules: Sequence[Rule], model: UrlModel, url: str = "url"
) -> DataFrame:
    """Add the `apply_rules` columns and ``block_probability``. If no rule matches, block when it exceeds 0.5.

    Null URLs are treated as empty, duplicate rows get the same result, and empty input gives empty output. A model
    trained on no examples blocks nothing.
    """
    with_rules = apply_rules(pack_columns(df, url=null_to_empty(url)), rules)
    scored = _with_features(
        with_rules, model.suffix_counts, model.n_examples, model.blocked_share
    ).withColumn("block_probability", model.trees.probability())
    classified = scored.withColumn(
        "verdict",
        expr("coalesce(verdict, IF(block_probability > 0.5, 'block', 'allow'))"),
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "block_probability"
    )


def add_lexical_features(df: DataFrame, url: str = "url") -> DataFrame:
    """Add the model's lexical URL features to help explain a verdict. Null URLs are treated as empty."""
    return unpack_columns(
        _with_lexical_features(pack_columns(df, **_parse_url_parts(url))),
        *_LEXICAL_FEATURES,
    )


def _parse_url_parts(url: str) -> dict[str, Column]:
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return {"url": null_to_empty(url), "host": ascii_lower(host), "path": path}


def _suffix_key(kind: str) -> Column:
    return xxhash64(lit(kind), expr(_SUFFIXES[kind]))


def _with_features(
    urls: DataFrame, suffix_counts: DataFrame, n_examples: float, blocked_share: float
) -> DataFrame:
    """Add suffix and lexical features, smoothing rare or unseen suffixes towards the overall block rate.

    ``suffix_counts`` is safe to broadcast because it holds only a few values per suffix in the bounded training sample.
    """
    join_keys = [
        name for name in suffix_counts.columns if name not in ("n", "n_blocked")
    ]
    for kind in _SUFFIXES:
        joined = urls.withColumn("suffix", _suffix_key(kind)).join(
            broadcast(suffix_counts), join_keys, "left"
        )
        urls = joined.selectExpr(
            *urls.columns,
            f"(zeroifnull(n_blocked) + {2 * blocked_share}D) / (zeroifnull(n) + 2) AS {kind}_blocked",
            f"round(log10((zeroifnull(n) + 1) / {n_examples + 1}D)) AS {kind}_share",
        )
    return _with_lexical_features(urls)


def _with_lexical_features(urls: DataFrame) -> DataFrame:
    return urls.withColumns(
        {name: expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
    )
