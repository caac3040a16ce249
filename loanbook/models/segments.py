"""Borrower segmentation with k-means clustering."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import date_from_key, to_date_key
from loanbook.functions.money import total
from loanbook.mart.schema import FACT_LOAN_SNAPSHOT
from loanbook.mart.star import MartSource, open_mart
from loanbook.models.training import repartition_deterministically
from loanbook.scratch import checkpoint
from loanbook.session import run_concurrently

_FEATURE_COLS = ("outstanding", "worst_dpd", "oldest_loan_days")
_POINTS_PER_PARTITION = 20_000
_MAX_ITERATIONS = 100

logger = logging.getLogger(__name__)


def borrower_segments(
    spark: SparkSession, source: MartSource, segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Cluster the latest snapshot's borrowers by exposure, days past due and loan age.

    Runs k-means on the log-transformed, standardised features. Because it can converge to a poor
    local optimum, it is fitted with several fixed seeds and the lowest-cost model is used.
    """
    mart = open_mart(spark, source)
    snapshot_date = mart.settings.latest_snapshot
    columns = ("member_code", "outstanding", "dpd", "start_date_id")
    loan_age_days = F.datediff(F.lit(snapshot_date), date_from_key("start_date_id"))
    borrowers_df = checkpoint(
        mart.star(
            FACT_LOAN_SNAPSHOT, *columns, snapshot_ids=[to_date_key(snapshot_date)]
        )
        .where("member_code IS NOT NULL")
        .groupBy("member_code")
        .agg(
            total("outstanding").alias("outstanding"),
            F.max("dpd").alias("worst_dpd"),
            F.max(loan_age_days).alias("oldest_loan_days"),
        )
    )
    log_exprs = [f"ln(1 + double(greatest({feature}, 0)))" for feature in _FEATURE_COLS]
    borrower_count, *feature_stats = borrowers_df.selectExpr(
        "count(*)",
        *(
            f"array(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
            for expr in log_exprs
        ),
    ).first()
    if not borrower_count:
        return borrowers_df.withColumn("segment_id", F.lit(1))

    scaled_features = {
        f"_{feature}": (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for feature, expr, (mean, stddev) in zip(
            _FEATURE_COLS, log_exprs, feature_stats
        )
    }
    repartitioned_df = repartition_deterministically(
        borrowers_df, ["member_code"], borrower_count // _POINTS_PER_PARTITION + 1
    )
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    features_df = assembler.transform(repartitioned_df.withColumns(scaled_features))

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct points than clusters.
        return KMeans(
            k=segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3, solver="row"
        ).fit(features_df)

    models = run_concurrently(spark, fit, range(restarts))
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / borrower_count, 6)
    )
    if best_model.summary.numIter == _MAX_ITERATIONS:
        logger.warning("the segments had not settled after %d steps", _MAX_ITERATIONS)
    return best_model.transform(features_df).selectExpr(
        *borrowers_df.columns, "prediction + 1 AS segment_id"
    )
