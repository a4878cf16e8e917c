"""Finding and redacting credentials, with built-in functions only.

Three patterns find what has a known form. Besides, any long token is reported if the tests of
`randomness` cannot tell it from a random one. How low its p-value may be is set from the corpus,
for each encoding and band of lengths, so that few of the reported tokens are ordinary text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    desc,
    explode,
    flatten,
    floor,
    inline,
    least,
    length,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from ringfence.llm import randomness
from ringfence.llm.corpus import sanitize_text, unique_temp_name
from ringfence.llm.spans import let, find_matches, redact, span

# A value assigned to a credential's name, a cloud access key, and a long hexadecimal number.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")
MIN_VALUE_LENGTH = 6

# On fewer than 20 characters the tests have next to no power.
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
# Ordinary text hardly ever reaches the first p-value; random tokens hardly ever miss the second.
RANDOM_P_THRESHOLD = 0.1
NON_RANDOM_P_THRESHOLD = 1e-4
_LEVELS_PER_DECADE = 10


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add `secrets`, the spans (kind, start, end) in the text, by start and then kind.

    The kinds are assign (with the name), access, hex and random. Those of one kind never overlap,
    those of different kinds may: a real key in hex is also random, and a row of zeros is not. A
    null or empty text has no spans. No text is shuffled.
    """
    levels = calibrate_thresholds(docs, false_discovery_rate)
    return docs.withColumn("secrets", secret_spans(sanitize_text(), levels))


def redact_secrets(
    docs: DataFrame, mark: str = "[REDACTED]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Put `mark` in the place of what `find_secrets` finds. Clean and null texts are untouched."""
    found = unique_temp_name()
    marked = docs.withColumn(
        found,
        secret_spans(sanitize_text(), calibrate_thresholds(docs, false_discovery_rate)),
    )
    return marked.withColumn("text", redact(col("text"), col(found), mark)).drop(found)


def calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.05
) -> dict[str, float]:
    """The lowest p-value to report in each stratum, from all distinct tokens of the corpus.

    Random tokens have uniform p-values. So the count above SURELY_RANDOM tells how many there are
    (Storey, 2002) and how many pass any lower level; whatever else passes is a false discovery.
    Each stratum takes the lowest level at which those stay within `false_discovery_rate`. Long
    tokens thus get a lenient level, and short ones among many identifiers a strict one. There are
    at most 27 strata for each encoding, and 31 levels in each.
    """
    tokens = docs.select(
        explode(regexp_extract_all(sanitize_text(), lit(TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    tested = tokens.distinct().select(inline(array(_score_token(col("token")))))
    steps = floor(log10(least("p", lit(RANDOM_P_THRESHOLD))) * _LEVELS_PER_DECADE)
    level = F.pow(10, steps / _LEVELS_PER_DECADE).alias("level")
    counts = (
        tested.filter(col("p") >= NON_RANDOM_P_THRESHOLD)
        .groupBy("stratum", level)
        .count()
    )

    downwards = Window.partitionBy("stratum").orderBy(desc("level"))
    passing = F.sum("count").over(downwards)
    sure = F.sum(when(col("level") >= RANDOM_P_THRESHOLD, col("count")).otherwise(0))
    truly_random = (
        (sure.over(downwards) + 1) / (1 - RANDOM_P_THRESHOLD) * (1 - col("level"))
    )
    rated = counts.withColumn("false_share", 1 - truly_random / passing)
    allowed = rated.filter(col("false_share") <= false_discovery_rate)
    return dict(allowed.groupBy("stratum").agg(F.min("level")).collect())


def secret_spans(text: Column, levels: Mapping[str, float]) -> Column:
    """The spans in a text, given the `levels` of `calibrate`. Other strata take the strictest."""
    by_stratum = create_map(*(lit(part) for pair in levels.items() for part in pair))
    by_stratum = by_stratum.cast("map<string, double>")

    def has_value(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, ASSIGNMENT_PATTERN, 2))
            >= MIN_VALUE_LENGTH
        )

    def passes(test: Column) -> Column:
        return test.p >= coalesce(by_stratum[test.stratum], lit(RANDOM_P_THRESHOLD))

    def in_order(body: Column) -> Column:
        found = array(
            F.filter(find_matches(body, ASSIGNMENT_PATTERN), has_value),
            find_matches(body, ACCESS_KEY_PATTERN),
            find_matches(body, HEX_PATTERN),
            F.filter(
                find_matches(body, TOKEN_PATTERN),
                lambda match: let(_score_token(match.value), passes),
            ),
        )
        return sort_array(flatten(transform(found, _with_kind)))

    kinds = lit([*PATTERN_KINDS, "random"])
    return transform(let(text, in_order), lambda match: span(kinds[match.kind], match))


def _with_kind(found: Column, kind: Column) -> Column:
    return transform(
        found,
        lambda m: struct(
            m.start.alias("start"), kind.alias("kind"), m.end.alias("end")
        ),
    )


def _score_token(token: Column) -> Column:
    """A token's stratum and p-value; null for one that is no candidate."""

    def result(encoding: Column) -> Column:
        stratum = concat_ws("/", encoding, floor(log2(length(token))))
        return when(
            encoding.isNotNull() & randomness.has_mixed_char_classes(token),
            struct(
                stratum.alias("stratum"),
                randomness.combined_p_value(token, encoding).alias("p"),
            ),
        )

    return let(randomness.detect_encoding(token), result)
