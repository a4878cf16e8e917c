import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from ringfence.llm.bpe import Tokenizer, read_ranks
from ringfence.storage import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    junk,
    make_labels,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import frame

BENCHMARK_ITEM = prose(24, 999)


def write_inputs(spark, folder, rows, labels) -> None:
    docs = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    inputs = {
        "documents": with_clashing_columns(
            docs, "kept", "component_id", "contaminated", "secrets"
        ),
        "labels": make_labels(spark, "quality", labels),
        "benchmark": frame(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in inputs.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, tmp_path):
    clean = [(n, prose(80 + n, n)) for n in range(100)]
    low_quality = [(n, junk(90, n)) for n in range(100, 112)]
    duplicates = [
        clean[0],
        (200, clean[1][1]),
        (201, f"{clean[2][1]} And more."),
        (None, clean[3][1]),
    ]
    leak = (300, f"{prose(90, 300)}\n{BENCHMARK_ITEM}")
    # The password is a dummy test value.
    secret, redacted = (
        (400, f"{prose(90, 400)} {suffix}")
        for suffix in ("passwd=sesame", "[REDACTED]")
    )
    rows = [*clean, *low_quality, *duplicates, leak, secret, *EDGE_CASE_ROWS]
    write_inputs(spark, tmp_path, rows, [(n, int(n < 100)) for n in range(20, 109)])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    dtypes = docs.dtypes
    remaining_by_stage = (
        [*duplicates, leak, secret],
        [leak, secret],
        [secret],
        [redacted],
    )
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == dtypes
        expected = [(doc_id, text, len(text)) for doc_id, text in clean + remaining]
        assert_same_rows(docs.select("doc_id", "text", "n_chars").collect(), expected)

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    decoded_text = Tokenizer(spark, read_ranks()).decode("token_ids").cast("string")
    assert_same_rows(
        tokens_df.select("doc_id", decoded_text).collect(), [*clean, redacted]
    )


@pytest.mark.parametrize("rows, kept", [([], []), ([(None, prose(30, 1))] * 2, [None])])
def test_runs_end_to_end_without_labels(spark, tmp_path, rows, kept):
    write_inputs(spark, tmp_path, rows, [])
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/tokens"])
    assert [
        row.doc_id for row in spark.read.parquet(f"{tmp_path}/tokens").collect()
    ] == kept
