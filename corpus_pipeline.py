"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and benchmark tables. Every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ringfence.llm.bpe import Tokenizer, read_ranks
from ringfence.llm.corpus import read_table, settle
from ringfence.llm.decontamination import drop_contaminated
from ringfence.llm.jaccard import JaccardJoin
from ringfence.llm.prefix_filter import SimilarityConfig
from ringfence.llm.quality_rules import QualityRules
from ringfence.llm.secrets import redact_secrets
from ringfence.session import build_session
from ringfence.sinks.datasets import publish
from ringfence.storage import scratch_space


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return QualityRules.fit(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id."""
    return JaccardJoin(docs, SimilarityConfig(width=5, threshold=0.8)).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute n_chars if present. Null texts stay null."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token_ids and n_tokens. Null or empty text yields no tokens."""
    return Tokenizer(spark, read_ranks()).encode(docs).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing intermediate results in shared storage."""
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    for stage in cleaning_stages:
        docs = settle(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and store its token ids."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="where to store the result")
    options = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with scratch_space(spark):
        publish(run(spark, options.data), options.output)


if __name__ == "__main__":
    main()
