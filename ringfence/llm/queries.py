"""Queries that run each operator with its standard settings on the tables in a data directory.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html) and `benchmark` (item_id, text), each as <name>.parquet. The results are audit
reports, with counts and digests instead of texts and token lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, sha2, size, trim

from ringfence.llm.bpe import Tokenizer, read_ranks
from ringfence.llm.corpus import read_table
from ringfence.llm.decontamination import find_contamination
from ringfence.llm.jaccard import JaccardJoin
from ringfence.llm.main_text import MainTextExtractor
from ringfence.llm.passages import remove_repeated_passages
from ringfence.llm.personal_data import find_personal_data
from ringfence.llm.prefix_filter import SimilarityConfig
from ringfence.llm.quality_ranking import QualityRanker
from ringfence.llm.quality_rules import QualityRules
from ringfence.llm.secrets import PATTERN_KINDS, find_secrets
from ringfence.llm.spans import format_spans, filter_by_kind
from ringfence.llm.toxicity import ToxicityModel
from ringfence.llm.training import held_out


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four most common kinds."""
    annotated = find_personal_data(read_table(spark, data_dir, "documents"))
    return annotated.select(
        "doc_id", *_span_report_columns("personal_data", "email", "ip", "card", "phone")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, _read_training_labels(spark, data_dir))
    return _build_score_report(model.score(docs, threshold=0.5))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return (
        MainTextExtractor.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard threshold of 0.85 on four-word shingles."""
    join = JaccardJoin(
        read_table(spark, data_dir, "documents"), SimilarityConfig(4, 0.85)
    )
    return join.groups().select("doc_id", "n_shingles", "component_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    tokenizer = Tokenizer(spark, read_ranks())
    return tokenizer.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = QualityRules.fit(docs, read_table(spark, data_dir, "labels")).apply(
        docs
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, and report removed word counts and a digest of what remains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs, width=20)
    single_spaced = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the 20% holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    ranker = QualityRanker.fit(docs, _read_training_labels(spark, data_dir))
    return _build_score_report(ranker.score(docs, threshold=0.3))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked word count and matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    annotated = find_contamination(docs, benchmark)
    return annotated.select("doc_id", "contaminated", "n_leaked_words", "item_ids")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the pattern-based kinds."""
    annotated = find_secrets(read_table(spark, data_dir, "documents"))
    return annotated.select("doc_id", *_span_report_columns("secrets", *PATTERN_KINDS))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def _build_score_report(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def _span_report_columns(spans: str, *base_kinds: str) -> list[Column]:
    return [
        *(
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]
