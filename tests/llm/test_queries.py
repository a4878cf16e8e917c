"""Validate the named queries on the sample corpus against SQL, plain Python or held-out labels."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest
import tiktoken

from ringfence.llm import queries
from ringfence.llm.bpe import SPLIT_PATTERN, read_ranks
from ringfence.llm.definitions import load_sql_definition
from tests.llm.support import make_documents
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.01")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect()
    for table in ("documents", "labels", "pages", "benchmark"):
        db.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return db


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.repeated_passages, "repeated_passages"),
        (queries.quality_verdicts, "rule_statistics"),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    expected = (
        connect_duckdb(corpus_dir).sql(load_sql_definition(statement)).to_arrow_table()
    )
    actual = query(spark, corpus_dir).toArrow().select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def test_token_digests(spark, corpus_dir):
    expected = []
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    for doc_id, text in (
        connect_duckdb(corpus_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        ids = np.array(reference_tokenizer.encode_ordinary(text), "<u4")
        expected.append(
            (doc_id, len(ids), digest(ids.tobytes()), digest(text.encode()))
        )
    assert_same_rows(queries.token_round_trip(spark, corpus_dir).collect(), expected)


def test_main_text_extracts_article_from_every_sample_page(spark, corpus_dir):
    expected = []
    for page_id, url, page_html in (
        connect_duckdb(corpus_dir).sql("FROM pages").fetchall()
    ):
        text_nodes = re.split(
            "<[^>]*>", page_html.split("<article>")[1].split("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(node).split()) for node in text_nodes if node.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_text(spark, corpus_dir).collect(), expected)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus_dir):
    normalize = r"regexp_replace(lower({}.text), '[^\pL\pN]+', '', 'g')".format
    expected = connect_duckdb(corpus_dir).sql(
        f"SELECT DISTINCT doc_id FROM (SELECT doc_id, {normalize('documents')} AS body FROM documents) "
        f"JOIN (SELECT {normalize('benchmark')} AS item FROM benchmark) ON contains(body, item)"
    )
    contaminated_df = (
        queries.benchmark_leaks(spark, corpus_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    assert_same_rows(contaminated_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "query, column", [(queries.toxicity, "toxic"), (queries.quality_scores, "quality")]
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, samples, tmp_path, query, column
):
    db = connect_duckdb(str(samples / "sf0.1"))
    labels = db.sql("FROM labels").df()
    true_labels = dict(zip(labels.doc_id, labels[column]))
    is_held_out = np.array(
        [zlib.crc32(str(n).encode()) % 5 == 0 for n in labels.doc_id]
    )
    labels.loc[is_held_out, column] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    db.sql("SELECT doc_id, text FROM documents").to_parquet(
        str(tmp_path / "documents.parquet")
    )

    scores = query(spark, str(samples / "sf0.1")).collect()
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in true_labels
    ]
    assert len(held_out_rows) == is_held_out.sum()
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.98
    )
    assert_same_rows(query(spark, str(tmp_path)).collect(), scores)


def test_span_reports(spark, tmp_path):
    # The email address, phone number and token are dummy test values.
    text = "😀 +1 555 010 0000 a@b.example tel:55501000 token=0123456789abcdef01234567"
    make_documents(spark, [text, None]).write.parquet(f"{tmp_path}/documents.parquet")
    pii_spans = "email:18:29,phone:2:17"
    secret_spans = "assign:43:73,hex:49:73"
    assert sorted(queries.personal_data(spark, str(tmp_path)).collect()) == [
        (0, 1, 0, 0, 1, digest(pii_spans.encode()), f"{pii_spans},local_phone:34:42"),
        (1, 0, 0, 0, 0, digest(b""), ""),
    ]
    assert sorted(queries.secrets(spark, str(tmp_path)).collect()) == [
        (0, 1, 0, 1, digest(secret_spans.encode()), secret_spans),
        (1, 0, 0, 0, digest(b""), ""),
    ]
