"""Test the built-in reports against the sample tables."""

import hashlib

import duckdb
import pytest

from airskill.llm import queries, queries_sql
from airskill.llm.execution import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import values_by_doc_id
from tests.llm.test_pii import REFERENCE_PATTERNS, find_valid_spans


@pytest.mark.parametrize("name", ["jaccard_join", "exact_search", "hard_negatives"])
def test_report_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        report_df = getattr(queries, name)(spark, sample_dir)
        assert (report_df.columns, collect_sorted_rows(report_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_quality_predictions_agree_with_labels(spark, sample_dir):
    scored_df = queries.quality_rules(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    predictions = values_by_doc_id(
        scored_df.filter("NOT base_failed"), "kept", "quality"
    )
    assert sum(predicted == label for predicted, label in predictions) > 0.98 * len(
        predictions
    )


def test_pii_scan_counts_and_hashes_validated_spans(spark, sample_dir):
    expected = []
    for spans in map(
        find_valid_spans,
        values_by_doc_id(read_table(spark, sample_dir, "documents"), "text"),
    ):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                *map(serialized_spans.count, REFERENCE_PATTERNS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    report_df = queries.pii_scan(spark, sample_dir)
    assert (
        values_by_doc_id(
            report_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
        )
        == expected
    )


def test_secret_scan_detects_only_token_assignments(spark, sample_dir):
    texts = values_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    expected = [text.lower().count('token = "') for text in texts]
    assert (
        values_by_doc_id(queries.secret_scan(spark, sample_dir), "n_secrets")
        == expected
    )
