"""Tests of whether a string could have been drawn at random, with built-in functions only.

A string's encoding is the first alphabet below that holds all its characters. Four tests then ask
whether they are uniform and independent draws from that alphabet: chi-squared on the symbols,
chi-squared on their classes (digits, capitals, small letters), the number of runs of one class,
and the serial correlation of neighbouring symbols. Fisher's method combines them into one p-value.
Keys and tokens spread evenly between 0 and 1, while words and identifiers fall close to 0.
"""

from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    create_map,
    exp,
    get,
    greatest,
    instr,
    length,
    lit,
    log,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from ringfence.llm.spans import let

# The alphabets in which keys are commonly written, from narrow to wide.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# Capitals, small letters, and the digits together with an alphabet's signs.
_CHAR_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")


def detect_encoding(token: Column) -> Column:
    """The name of the narrowest alphabet that holds the token; null if none does."""
    fits = (
        when(translate(token, alphabet, "") == "", name)
        for name, alphabet in ALPHABETS.items()
    )
    return coalesce(*fits)


def has_mixed_char_classes(token: Column) -> Column:
    """Whether it has two of capitals, small letters and digits. Plain words and numbers do not."""
    return (
        reduce(
            add, (token.rlike(kind).cast("int") for kind in ("[A-Z]", "[a-z]", "[0-9]"))
        )
        > 1
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """The p-value of each test, for a token of at least two characters."""
    tests = {
        "symbols": _symbol_frequency_test,
        "classes": _char_class_test,
        "runs": _runs_test,
        "serial": _serial_correlation_test,
    }
    alphabets = create_map(*(lit(part) for pair in ALPHABETS.items() for part in pair))
    return let(
        alphabets[encoding],
        lambda alphabet: struct(
            *(test(token, alphabet).alias(n) for n, test in tests.items())
        ),
    )


def combined_p_value(token: Column, encoding: Column) -> Column:
    """The chance that a random token of this length and encoding does as badly in the battery."""

    def fisher(p: Column) -> Column:
        product = greatest(p.symbols * p.classes * p.runs * p.serial, lit(1e-300))
        return let(-log(product), lambda x: exp(-x) * (1 + x + x**2 / 2 + x**3 / 6))

    return let(run_randomness_tests(token, encoding), fisher)


def _length(text: Column) -> Column:
    return length(text).cast("double")


def _char_class_fractions(text: Column) -> Column:
    return array(
        *(regexp_count(text, lit(kind)) / _length(text) for kind in _CHAR_CLASSES)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _symbol_frequency_test(token: Column, alphabet: Column) -> Column:
    n, k = _length(token), _length(alphabet)
    squares = transform(
        split(alphabet, ""), lambda c: (n - length(replace(token, c))) ** 2
    )
    return _chi_squared_tail(_array_sum(squares) * k / n - n, k - 1)


def _char_class_test(token: Column, alphabet: Column) -> Column:
    """Classes that the alphabet lacks divide by zero, and so drop out."""
    shares = _char_class_fractions(token), _char_class_fractions(alphabet)
    terms = zip_with(*shares, lambda seen, due: try_divide((seen - due) ** 2, due))
    return let(
        F.filter(terms, lambda term: term.isNotNull()),
        lambda kept: _chi_squared_tail(
            _length(token) * _array_sum(kept), size(kept) - 1
        ),
    )


def _runs_test(token: Column, alphabet: Column) -> Column:
    """The test of Wald and Wolfowitz. It takes the class sizes as given, so its evidence is new."""
    n = _length(token)
    runs = regexp_count(token, lit("+|".join(_CHAR_CLASSES) + "+"))

    def deviation(shares: Column) -> Column:
        two, three = (shares[0] ** m + shares[1] ** m + shares[2] ** m for m in (2, 3))
        variance = n * (two * (n * two + n + 1) - 2 * n * three - 1) / (n - 1)
        return (runs - 1 - n * (1 - two)) / sqrt(greatest(variance, lit(1e-9)))

    return 2 * _normal_tail(F.abs(let(_char_class_fractions(token), deviation)))


def _serial_correlation_test(token: Column, alphabet: Column) -> Column:
    n, k = _length(token), _length(alphabet)
    centred = transform(split(token, ""), lambda c: instr(alphabet, c) - (k + 1) / 2)
    products = let(
        centred,
        lambda xs: transform(xs, lambda x, i: x * coalesce(get(xs, i + 1), lit(0.0))),
    )
    return 2 * _normal_tail(
        F.abs(_array_sum(products)) / ((k**2 - 1) / 12) / sqrt(n - 1)
    )


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """By the cube-root approximation of Wilson and Hilferty (1931)."""
    variance = 2 / (9 * freedom)
    return _normal_tail((cbrt(statistic / freedom) - 1 + variance) / sqrt(variance))


def _normal_tail(z: Column) -> Column:
    """By the logistic approximation of Page (1977)."""
    return let(z, lambda x: 1 / (1 + exp(1.5976 * x + 0.070566 * x**3)))
