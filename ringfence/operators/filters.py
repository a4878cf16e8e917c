"""Row filters. All are plain predicates, which Spark can push down to the scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper

from ringfence.functions import phones
from ringfence.functions.text import is_blank
from ringfence.rules.scopes import RUN_DATE, Scope

Choices = str | Sequence[str] | None


def combine_conditions(conditions: Sequence[Column]) -> Column:
    """Combine conditions with AND. An empty sequence evaluates to true."""
    return reduce(and_, conditions) if conditions else lit(True)


def as_list(choices: Choices) -> list[str]:
    """Convert a string, a sequence or None to a list."""
    return [choices] if isinstance(choices, str) else list(choices or ())


def isin_ignore_case(value: Column | str, choices: str | Sequence[str]) -> Column:
    """Check whether the value is in `choices`, ignoring case but not accents or whitespace."""
    return upper(value).isin([choice.upper() for choice in as_list(choices)])


@dataclass(frozen=True)
class Segment:
    """Criteria to filter leads by area, type and program. Each is a value, a list, or None for all.

    `program_pattern` is a case-insensitive regular expression matched anywhere in the program.
    """

    areas: Choices = None
    types: Choices = None
    programs: Choices = None
    program_pattern: str | None = None

    def condition(self) -> Column:
        criteria = {"area": self.areas, "type": self.types, "program": self.programs}
        conditions = [
            isin_ignore_case(name, values)
            for name, values in criteria.items()
            if values is not None
        ]
        if self.program_pattern is not None:
            conditions.append(col("program").rlike(f"(?iu){self.program_pattern}"))
        return combine_conditions(conditions)


def filter_segment(df: DataFrame, segment: Segment) -> DataFrame:
    """Keep leads that match the segment. Rows with a null in a filtered column are dropped."""
    return df.filter(segment.condition())


def filter_time_window(
    df: DataFrame, column: str, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Keep rows with a non-null timestamp from `since` (inclusive) to `before` (exclusive)."""
    timestamp = col(column)
    conditions = [timestamp.isNotNull()]
    if since is not None:
        conditions.append(timestamp >= lit(since))
    if before is not None:
        conditions.append(timestamp < lit(before))
    return df.filter(combine_conditions(conditions))


def filter_scope(df: DataFrame, scope: Scope, as_of: date = RUN_DATE) -> DataFrame:
    """Keep rows that match the scope's campaigns or queues, from its start date onward."""
    if scope.match is not None:
        df = df.filter(scope.match(scope.column))
    return filter_time_window(df, scope.time_column, since=scope.first_day(as_of))


def filter_non_blank_contacts(
    df: DataFrame, columns: Sequence[str] = ("email", "phone")
) -> DataFrame:
    """Keep rows where no contact column is null or blank."""
    return df.filter(combine_conditions([~is_blank(name) for name in columns]))


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that are null in all of `columns`, which defaults to every column."""
    return df.dropna(how="all", subset=columns and list(columns))


def filter_mobile(df: DataFrame, column: str = "phone") -> DataFrame:
    """Keep rows with a mobile number. Expects digits-only phone numbers."""
    return df.filter(phones.is_mobile(column))


def is_within_cap(counter: str, cap: Column | int, *, inclusive: bool) -> Column:
    """Check whether a counter is below the cap, or equal to it if `inclusive`. Null counts as 0."""
    count = coalesce(counter, lit(0))
    return count <= cap if inclusive else count < cap


def filter_contact_cap(
    df: DataFrame, counter: str, cap: int | None, *, inclusive: bool
) -> DataFrame:
    """Keep rows whose contact count is within `cap`, or all rows if `cap` is None."""
    return (
        df
        if cap is None
        else df.filter(is_within_cap(counter, cap, inclusive=inclusive))
    )


def filter_flags(
    df: DataFrame, require: Sequence[str] = (), reject: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with every `require` flag true and every `reject` flag false; drop the flags."""
    conditions = [col(flag) for flag in require] + [~col(flag) for flag in reject]
    return df.filter(combine_conditions(conditions)).drop(*require, *reject)
