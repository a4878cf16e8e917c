"""Normalization of user-entered text: whitespace, emails, names and accents."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    upper,
)
from pyspark.sql.types import StringType

# Every character with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or only whitespace, or null for null input."""
    return strip(text) == ""


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address for comparison."""
    return lower(strip(email))


def contact_key(
    first_col: Column | str, *other_cols: Column | str, separator: str = ";"
) -> Column:
    """Build a composite key delimited by `separator`. The key is null if any column is null."""
    parts = [first_col]
    for col in other_cols:
        parts += [lit(separator), col]
    return concat(*parts)


def first_name(name: Column | str, *, title_case: bool = True) -> Column:
    """Return the name up to the first space, capitalized for a greeting, or "" for null input.

    ANA-MARIA SILVA becomes Ana-Maria, or Ana-maria if `title_case` is False.
    """
    first_token = substring_index(coalesce(name, lit("")), " ", 1)
    if not title_case:
        return initcap(first_token)
    segments = regexp_extract_all(first_token, lit(r"\p{L}[\p{L}\p{M}]*|\P{L}+"), 0)
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def _normalize_nfkd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFKD")


def fold_accents(text: Column | str) -> Column:
    """Convert text to uppercase ASCII, removing accents and expanding ligatures.

    Spark has no built-in Unicode normalization, so that step uses an Arrow kernel.
    """
    decomposed = arrow_udf(_normalize_nfkd, StringType())(text)
    return upper(regexp_replace(decomposed, r"[^\x00-\x7F]+", ""))
