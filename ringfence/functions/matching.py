"""Declarative business rules that compile to column expressions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, size, when

from ringfence.functions.text import as_column


class Matcher:
    """Predicate that matches a value against a list of terms. Calling it never yields null."""

    def __init__(self, *terms: str | int):
        self.terms = terms

    def __repr__(self) -> str:
        return f"{type(self).__name__}({', '.join(map(repr, self.terms))})"

    def __call__(self, value: Column | str) -> Column:
        value = as_column(value)
        return value.isNotNull() & self.test(value)

    def count_in(self, values: Column | str) -> Column:
        """Count the matching elements of an array column."""
        return size(F.filter(values, lambda value: self(value)))

    def test(self, value: Column) -> Column:
        """Return the raw predicate, which may evaluate to null for null input."""
        raise NotImplementedError

    def _any_term(self, predicate: Callable[[str], Column]) -> Column:
        return reduce(or_, map(predicate, self.terms)) if self.terms else lit(False)


class Equals(Matcher):
    """Match values equal to any of the terms."""

    def test(self, value: Column) -> Column:
        return value.isin(*self.terms)


class Contains(Matcher):
    """Match values containing any term as a substring (case-insensitive, accent-sensitive)."""

    def test(self, value: Column) -> Column:
        lowered = lower(value)
        return self._any_term(lambda term: lowered.contains(term.lower()))


class StartsWith(Matcher):
    """Match values starting with any of the terms (case-sensitive)."""

    def test(self, value: Column) -> Column:
        return self._any_term(value.startswith)


class IsNull(Matcher):
    """Match null values."""

    def __call__(self, value: Column | str) -> Column:
        return self.test(as_column(value))

    def test(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class Labels:
    """Ordered (matcher, label) rules that map a column to the label of the first matching rule.

    Unmatched values map to `default`, or are left unchanged if `keep_others` is set.
    """

    rules: tuple[tuple[Matcher, str | int], ...]
    default: str | int | None = None
    keep_others: bool = False

    @classmethod
    def exact(cls, mapping: dict, **options) -> "Labels":
        """Build exact-match rules from a value-to-label mapping."""
        return cls(
            tuple((Equals(value), label) for value, label in mapping.items()), **options
        )

    def __call__(self, value: Column | str) -> Column:
        value = as_column(value)
        fallback = value if self.keep_others else lit(self.default)
        if not self.rules:
            return fallback
        (matcher, label), *remaining_rules = self.rules
        case_expr = when(matcher.test(value), label)
        for matcher, label in remaining_rules:
            case_expr = case_expr.when(matcher.test(value), label)
        return case_expr.otherwise(fallback)
