"""Find personal data by weak supervision, with built-in functions only and without shuffling a text.

Loose patterns propose spans, and four labelers vote on each: its form, a gazetteer, the words before it, and whether
it stands free. The patterns of votes are counted over the whole corpus. From those counts, expectation-maximisation
estimates how reliable each labeler is for each kind, and a span classifier is trained on the resulting soft labels.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    concat,
    exp,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from gleanery.llm.frames import pack_columns, unpack_columns
from gleanery.llm.personal_kinds import PII_KINDS, PiiKind, any_word_pattern
from gleanery.llm.spans import let, find_match_spans, cumulative_aggregate
from gleanery.llm.text import null_to_empty
from gleanery.llm.weak_labels import estimate_reliabilities, fit_logistic

LABELERS = ("form", "gazetteer", "cue", "boundary")
_SPAN_FEATURES = (
    "constant",
    "is_long",
    "is_very_long",
    "is_grouped",
    "follows_colon",
    "starts_line",
)
_CONTEXT_CHARS = 32
# Words that announce a number or name which belongs to a thing.
_NEGATIVE_CUES = any_word_pattern(
    "article build chapter figure invoice isbn model order page product serial sku ticket version"
)


@dataclass(frozen=True)
class SpanModel:
    """For each kind by name: the classifier's weights, and the result of `estimate_reliabilities` for inspection."""

    kinds: Sequence[PiiKind]
    weights: Mapping[str, np.ndarray]
    reliabilities: Mapping[str, np.ndarray]


def fit_span_model(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS, text: str = "text"
) -> SpanModel:
    """Learn from the votes on all spans of all texts; no labels are needed.

    Only one count per pattern of votes and traits leaves the cluster, a few thousand per kind at the very most. Of
    a kind that the corpus lacks, the model later accepts only certain spans.
    """
    spans = _with_candidate_spans(docs, kinds, text).select(inline_outer("proposals"))
    patterns = sorted(
        row
        for row in spans.groupBy("rank", "is_certain", "features").count().collect()
        if row.features
    )
    weights, reliabilities = {}, {}
    for rank, kind in enumerate(kinds):
        own = [row for row in patterns if row.rank == rank]
        features = np.array([row.features for row in own], int).reshape(
            -1, len(LABELERS) + len(_SPAN_FEATURES)
        )
        counts = np.array([row["count"] for row in own])
        is_certain = np.array([row.is_certain for row in own], bool)
        truth, reliabilities[kind.name] = estimate_reliabilities(
            features[:, : len(LABELERS)], counts, is_certain
        )
        weights[kind.name] = fit_logistic(features, truth, counts)
    return SpanModel(kinds, weights, reliabilities)


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add ``spans``: an array of (kind, start, end, is_certain, probability), by start and then in the kinds' order.

    Valid spans of certain kinds are always there. Another is added if some labeler votes for it, the classifier
    rates it above the threshold, and no earlier span covers it. `spans.redact` takes the result.

    Null and empty texts have no spans, repeated rows get the same ones, and no rows give no rows.
    """
    names = lit([kind.name for kind in model.kinds])
    weights = array(*(lit(model.weights[kind.name]) for kind in model.kinds))

    def rate(span: Column) -> Column:
        terms = zip_with(
            span["features"],
            weights[span["rank"]],
            lambda feature, weight: feature * weight,
        )
        margin = aggregate(terms, lit(0.0), lambda total, term: total + term)
        kept = (span[name].alias(name) for name in ("start", "end", "is_certain"))
        return struct(
            names[span["rank"]].alias("kind"),
            *kept,
            (1 / (1 + exp(-margin))).alias("probability")
        )

    def uncovered(spans: Column) -> Column:
        def sticks_out(reach: Column) -> Callable[[Column, Column], Column]:
            return lambda span, place: span["is_certain"] | (
                span["end"] > zeroifnull(get(reach, place - 1))
            )

        return let(
            cumulative_aggregate(spans["end"], greatest),
            lambda reach: F.filter(spans, sticks_out(reach)),
        )

    backed = F.filter(
        "proposals",
        lambda span: array_contains(F.slice(span["features"], 1, len(LABELERS)), 1),
    )
    rated = transform(sort_array(backed), rate)
    accepted = F.filter(
        rated, lambda span: span["is_certain"] | (span["probability"] > threshold)
    )
    return unpack_columns(
        _with_candidate_spans(docs, model.kinds, text).withColumn(
            "spans", let(accepted, uncovered)
        ),
        "spans",
    )


def _with_candidate_spans(
    docs: DataFrame, kinds: Sequence[PiiKind], text: str
) -> DataFrame:
    """The packed rows with ``proposals``: (start, rank of the kind, end, is_certain, features)."""
    needs = list(dict.fromkeys(kind.needs for kind in kinds))

    def propose(rank: int, kind: PiiKind, is_met: Column) -> Column:
        matches = find_match_spans(col("text"), kind.pattern, _CONTEXT_CHARS)
        described = transform(
            matches, lambda match: _extract_span_features(match, rank, kind)
        )
        return when(is_met[needs.index(kind.needs)], described).otherwise(array())

    proposals = let(
        array(*(col("text").rlike(need) for need in needs)),
        lambda is_met: concat(
            *(propose(rank, kind, is_met) for rank, kind in enumerate(kinds))
        ),
    )
    return pack_columns(docs, text=null_to_empty(text)).select(
        "row", proposals.alias("proposals")
    )


def _extract_span_features(match: Column, rank: int, kind: PiiKind) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def vote(against: Column, in_favour: Column) -> Column:
        return when(against, -1).when(in_favour, 1).otherwise(0)

    def with_validity(is_valid: Column) -> Column:
        features = {
            "form": vote(~is_valid, is_valid),
            "gazetteer": vote(value.rlike(kind.impersonal), value.rlike(kind.listed)),
            "cue": before.rlike(any_word_pattern(kind.cues)).cast("int")
            - before.rlike(_NEGATIVE_CUES).cast("int"),
            "boundary": vote(
                before.rlike(r"[\p{L}\p{N}_]\z") | after.rlike(r"\A[\p{L}\p{N}_]"),
                lit(False),
            ),
            "constant": lit(1),
            "is_long": length(value) >= 10,
            "is_very_long": length(value) >= 24,
            "is_grouped": value.rlike("[ .-]"),
            "follows_colon": before.rlike(r"[:=]\s*\z"),
            "starts_line": before.rlike(r"(?:\A|\n)\z"),
        }
        return struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            (is_valid.eqNullSafe(True) & lit(kind.certain)).alias("is_certain"),
            array(
                *(features[name].cast("int") for name in (*LABELERS, *_SPAN_FEATURES))
            ).alias("features"),
        )

    return let(kind.is_valid(value), with_validity)
