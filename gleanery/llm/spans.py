"""Text spans as array columns, using built-in Spark functions. Offsets are in code points and ends are exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    concat,
    concat_ws,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def cumulative_aggregate(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers, using a prefix scan of O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(values))) - 1), values, scan_step
        )

    return let(numbers.cast("array<int>"), scan)


def find_match_spans(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value, before, after). ``pattern`` must not match ''.

    ``before`` and ``after`` hold up to ``context_chars`` characters, stopping at the adjacent match. Spark does not
    report offsets for multiple matches, so they are computed from the cumulative lengths of the matches and gaps.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            cumulative_aggregate(segment_lengths, lambda x, y: x + y),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[kind]``, merging overlaps. ``spans`` must be sorted by start. Null text stays null."""

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            return when(
                span["start"] >= prev_end,
                format_string(
                    "%s[%s]", slice_text(prev_end, span["start"]), span["kind"]
                ),
            )

        return concat(
            array_join(transform(spans, render_segment), ""),
            slice_text(array_max(max_ends), size(chars)),
        )

    redacted = let(
        split(text, ""),
        lambda chars: let(
            cumulative_aggregate(spans["end"], greatest),
            lambda max_ends: replace_spans(chars, max_ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
