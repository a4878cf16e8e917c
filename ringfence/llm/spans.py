"""Find, format and redact text spans, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Positions are zero-based code point offsets, and the end is exclusive.
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Inside lambdas, Spark would otherwise re-evaluate it at every reference.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def span(kind: str | Column, match: Column) -> Column:
    kind = lit(kind).alias("kind")
    return struct(kind, match["start"].alias("start"), match["end"].alias("end"))


def running_totals(numbers: Column) -> Column:
    """Compute an array's prefix sums in O(n log n). Appending one by one would copy O(n^2)."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan_levels(values: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))

    return let(
        numbers, lambda values: aggregate(scan_levels(values), values, scan_step)
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (value, start, end).

    The pattern must not produce empty matches.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = running_totals(
            zip_with(gaps, values, lambda a, b: F.length(a) + F.length(b))
        )
        return when(size(values) > 0, zip_with(values, ends, _match_struct)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _match_struct(value: Column, end: Column) -> Column:
    return struct(
        value.alias("value"), (end - F.length(value)).alias("start"), end.alias("end")
    )


def filter_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated "kind:start:end" entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def gaps_between(starts: Column, ends: Column, length: Column) -> Column:
    """Return the parts of range(length) that no interval covers, as (start, end).

    The first and last gaps may be empty. Even when intervals overlap, each gap lies between the
    n-th end and the (n + 1)-th start in sorted order.
    """
    pairs = zip_with(
        concat(array(lit(0)), sort_array(ends)),
        concat(sort_array(starts), array(length)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return let(
        pairs,
        lambda gaps: F.filter(
            gaps, lambda g, i: (g.start < g.end) | i.isin(0, size(gaps) - 1)
        ),
    )


def redact(text: Column, spans: Column, replacement: str = "[REDACTED]") -> Column:
    """Replace each run of overlapping or adjacent spans with `replacement`.

    Text without spans is unchanged.
    """

    def replace_spans(characters: Column) -> Column:
        gaps = gaps_between(spans["start"], spans["end"], size(characters))
        parts = transform(
            gaps, lambda g: F.slice(characters, g.start + 1, g.end - g.start)
        )
        return array_join(
            transform(parts, lambda part: array_join(part, "")), replacement
        )

    return when(size(spans) > 0, let(split(text, ""), replace_spans)).otherwise(text)
