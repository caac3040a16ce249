"""Sample loans for auditors to verify against paper records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import to_date_key
from loanbook.functions.money import ratio, total, floor_divide
from loanbook.mart.schema import FACT_LOAN_SNAPSHOT
from loanbook.mart.star import MartSource, open_mart
from loanbook.operators.lookup import lookup_join
from loanbook.operators.numbering import add_running_sums


def audit_sample(
    spark: SparkSession,
    source: MartSource,
    points: int = 25,
    snapshot_id: int | None = None,
) -> DataFrame:
    """Select a monetary-unit sample of live loans per branch, by default at the latest snapshot.

    The cumulative sum of positive balances, ordered by loan id, is split into `points` equal
    intervals, and the loan containing each interval's midpoint is selected. Larger loans are more
    likely to be selected, and a loan at least as large as the sampling interval always is.
    """
    mart = open_mart(spark, source)
    target_snapshot_id = snapshot_id or to_date_key(mart.settings.latest_snapshot)
    loans = mart.star(
        FACT_LOAN_SNAPSHOT,
        "loan_id",
        "branch_code",
        "outstanding",
        snapshot_ids=[target_snapshot_id],
    ).where("outstanding > 0")
    cumulative_balances = add_running_sums(
        loans, ["branch_code"], ["loan_id"], {"reach": F.col("outstanding")}
    )
    branch_totals = cumulative_balances.groupBy("branch_code").agg(
        total("outstanding").alias("branch_total")
    )

    def count_points_up_to(amount: str) -> Column:
        return floor_divide(
            f"{2 * points} * ({amount}) + branch_total", "2 * branch_total"
        )

    hits = (
        count_points_up_to("reach") - count_points_up_to("reach - outstanding")
    ).cast("int")
    return (
        lookup_join(cumulative_balances, branch_totals, "branch_code")
        .withColumn("hits", hits)
        .where("hits > 0")
        .select(
            *loans.columns,
            "hits",
            ratio("hits * branch_total", F.lit(points).cast("long")).alias(
                "represented_amount"
            ),
        )
    )
