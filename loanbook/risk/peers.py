"""Peer group risk comparison, controlling for branch, product and vintage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.arrears import at_risk
from loanbook.functions.codes import COMMERCIAL
from loanbook.functions.money import ratio, total, total_or_zero
from loanbook.mart.schema import FACT_LOAN_SNAPSHOT
from loanbook.mart.star import MartSource, open_mart

_COMPARISON_ATTRIBUTES = ["gender", "officer_label"]
_LOAN_COLS = [
    "snapshot_id",
    "branch_code",
    "product_code",
    "start_date_id",
    "officer_role",
]
_BALANCE_COLS = ["class_id", "outstanding"]


def like_for_like_risk(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compare actual and expected PAR 30 by gender and by commercial officer.

    A loan's expected rate is the PAR 30 of its peer group: loans with the same snapshot, branch,
    product and start year. A `relative_risk` of 1 means the same risk as peers. Only positive
    balances are included, and officer peer groups contain only commercial officers' loans.
    """
    peer_keys = [
        "snapshot_id",
        "attribute",
        "branch_code",
        "product_code",
        "start_year",
    ]
    # Loans are pre-aggregated, so each window partition has at most one row per gender or officer.
    peer_window = Window.partitionBy(*peer_keys)
    expected_rate = ratio(
        F.sum("late").over(peer_window), F.sum("balance").over(peer_window)
    )
    return (
        open_mart(spark, source)
        .star(FACT_LOAN_SNAPSHOT, *_LOAN_COLS, *_BALANCE_COLS, *_COMPARISON_ATTRIBUTES)
        .where("outstanding > 0")
        .unpivot(
            [*_LOAN_COLS, *_BALANCE_COLS],
            _COMPARISON_ATTRIBUTES,
            "attribute",
            "attribute_value",
        )
        .where(f"attribute = 'gender' OR officer_role = '{COMMERCIAL}'")
        .withColumn("start_year", F.expr("start_date_id div 10000"))
        .groupBy(*peer_keys, "attribute_value")
        .agg(
            F.expr("count(*) AS loans"),
            total("outstanding").alias("balance"),
            total_or_zero("outstanding", at_risk()).alias("late"),
        )
        .withColumn("expected", F.col("balance") * expected_rate)
        .groupBy("snapshot_id", "attribute", "attribute_value")
        .agg(
            F.sum("loans").alias("active_loans"),
            total("balance").alias("outstanding"),
            total("late").alias("par30_amount"),
            F.sum("expected").alias("expected_par30_amount"),
        )
        .withColumn(
            "relative_risk", F.try_divide("par30_amount", "expected_par30_amount")
        )
    )
