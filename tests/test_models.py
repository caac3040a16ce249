"""Tests for model accuracy on held-out data, data leakage and determinism."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanbook import read_files
from loanbook.models.behaviour import arrears_early_warning, collections_forecast
from loanbook.models.segments import borrower_segments
from loanbook.models.write_offs import write_off_scoring
from loanbook.specs import build_sql
from tests.books import collect_as_dict, make_book, session_conf
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def odd_book(spark, odd_folder):
    return read_files(spark, odd_folder)


def reference_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 100
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_book_as_of_mid_2024(book):
    """Remove payments and settlements after 2024-06-30 and mask statuses that leak outcomes."""
    masked_columns = {
        "settled_date": F.expr(
            "if(settled_date <= DATE '2024-06-30', settled_date, NULL)"
        ),
        "status": F.expr("if(status IN ('SD', 'PE'), 'DC', status)"),
    }
    return book.with_tables(
        loans=book["loans"].withColumns(masked_columns),
        repayments=book["repayments"]
        .where("paid_date <= DATE '2024-06-30'")
        .repartition(3),
    )


def test_write_off_scores_exceed_min_auc_on_next_vintage(spark, data_dir):
    scored = (
        write_off_scoring(spark, data_dir / "sf0.1")
        .where("start_year = 2022")
        .toPandas()
    )
    assert reference_auc(scored.is_written_off, scored.score) > 0.7


def test_write_off_scores_use_only_data_known_at_origination(spark, odd_book):
    is_recent = "start_date >= DATE '2022-01-01' AND status IN ('DC', 'SD', 'PE')"
    scored = write_off_scoring(spark, odd_book).toArrow()
    assert scored.num_rows == odd_book["loans"].where(is_recent).count()
    assert all(0 <= score <= 1 for score in scored["score"].to_pylist())

    applications_df = odd_book["applications"]
    future_updates = {
        "validated_at": F.expr("TIMESTAMP_NTZ '2040-01-01'"),
        "product_code": F.lit("X"),
    }
    altered_outcomes = {
        "status": F.expr(f"if({is_recent}, 'PE', status)"),
        "settled_date": F.expr(f"if({is_recent}, NULL, settled_date)"),
    }
    altered_book = odd_book.with_tables(
        loans=odd_book["loans"].withColumns(altered_outcomes).repartition(3),
        applications=applications_df.unionByName(
            applications_df.withColumns(future_updates)
        ),
    )
    assert_same_rows(
        write_off_scoring(spark, altered_book), scored, ignore=["is_written_off"]
    )


def test_early_warning_exceeds_min_auc_on_next_quarter(spark, data_dir):
    scored = arrears_early_warning(spark, data_dir / "sf0.1").toPandas()
    assert reference_auc(scored.went_late, scored.score) > 0.8


def test_early_warning_covers_healthy_loans_without_data_leakage(
    spark, odd_book, odd_folder
):
    scored = arrears_early_warning(spark, odd_book).toArrow()
    assert_same_rows(
        scored, run_sql(odd_folder, build_sql("healthy_loans")), ignore=["score"]
    )
    point_in_time_df = arrears_early_warning(spark, make_book_as_of_mid_2024(odd_book))
    assert_same_rows(point_in_time_df, scored, ignore=["went_late"])


def test_forecast_outperforms_full_repayment_baseline(spark, data_dir):
    rows = collections_forecast(spark, data_dir / "sf0.1").collect()
    error = sum(abs(row.forecast - float(row.principal_collected)) for row in rows)
    naive_error = float(
        sum(abs(row.principal_due - row.principal_collected) for row in rows)
    )
    assert error < 0.65 * naive_error


def test_forecast_covers_next_quarter_without_data_leakage(spark, odd_book, odd_folder):
    forecast = collections_forecast(spark, odd_book).toArrow()
    next_quarter = run_sql(odd_folder, build_sql("next_quarter_collections"))
    assert_same_rows(forecast, next_quarter, ignore=["forecast"])
    assert all(amount >= 0 for amount in forecast["forecast"].to_pylist())
    point_in_time_df = collections_forecast(spark, make_book_as_of_mid_2024(odd_book))
    assert_same_rows(point_in_time_df, forecast, ignore=["principal_collected"])


def test_segment_clusters_are_compact_and_converged(spark, data_dir):
    borrowers = borrower_segments(spark, data_dir / "sf0.01").toPandas()
    features = borrowers[["outstanding", "worst_dpd", "oldest_loan_days"]].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(borrowers.segment_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), borrowers.segment_id - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).to_numpy().sum()


def test_segments_cover_all_borrowers_and_are_independent_of_partitioning(
    spark, odd_book, odd_folder
):
    segments = borrower_segments(spark, odd_book).toArrow()
    borrowers = run_sql(odd_folder, build_sql("borrower_traits"))
    assert_same_rows(segments, borrowers, ignore=["segment_id"])
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(borrower_segments(spark, odd_book), segments)


def test_models_fall_back_to_defaults_without_training_history(spark):
    cold_start_book = make_book(
        spark,
        members=[("A",)],
        companies=[("A",)],
        applications=[("D", None, None, "A")],
        loans=[("K01A", "D", "2024-06-01", None, 100, "DC")],
        loan_schedule=[("K01A", "2024-07-15", 100)],
    )
    assert collect_as_dict(
        write_off_scoring(spark, cold_start_book), "loan_id", "score"
    ) == {"K01A": 0.5}
    assert collect_as_dict(
        arrears_early_warning(spark, cold_start_book), "loan_id", "score"
    ) == {"K01A": 0.5}
    assert [
        row.forecast for row in collections_forecast(spark, cold_start_book).collect()
    ] == [100]
    assert collect_as_dict(
        borrower_segments(spark, cold_start_book), "member_code", "segment_id"
    ) == {"A": 1}
