"""Outstanding principal and days past due per loan at every month-end in a range.

An installment's balance only changes in months with a payment. Only those deltas are shuffled, so
shuffle size barely grows with the number of months. They are then exploded to month-ends and
aggregated within each loan's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.arrears import arrears_class, days_past_due
from loanbook.functions.codes import extract_branch_code
from loanbook.functions.dates import date_key, last_day_of, month_end, month_number
from loanbook.functions.money import from_units
from loanbook.ledger.entries import ledger_entries, collapse_future_installments
from loanbook.ledger.positions import unpaid_since
from loanbook.ledger.scope import with_live_months
from loanbook.operators.frames import union_by_name
from loanbook.sources.book import LoanBook


def monthly_positions(
    book: LoanBook, loans: DataFrame, months: range, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per live loan and month-end, using the same rules as `loan_positions`.

    Months are numbered by `to_month_number`. The output has `loan_id`, `branch_code`, the loan
    columns listed in `keep`, `month`, `last_month` (the loan's last live month in the range),
    `snapshot_date`, `snapshot_id`, `outstanding`, `dpd` and `class_id`.
    """
    live = with_live_months(loans, months)
    # Repartition by loan once; the join, window and final aggregation reuse this partitioning.
    deltas = (
        _monthly_balance_changes(book, live, months)
        .repartition("loan_id")
        .join(live, "loan_id")
    )

    # An installment has at most one delta per month, regardless of the number of payments.
    installment_window = "PARTITION BY loan_id, due_date ORDER BY month"
    cumulative_window = f"OVER ({installment_window} ROWS UNBOUNDED PRECEDING)"
    spans = deltas.selectExpr(
        "loan_id",
        "last_month",
        *keep,
        "due_date",
        f"sum(due_change) {cumulative_window} AS due_units",
        f"sum(paid_change) {cumulative_window} AS paid_units",
        "greatest(month, first_month) AS span_start",
        f"least(lead(month) OVER ({installment_window}) - 1, last_month) AS span_end",
    )
    balance = "coalesce(due_units, 0) - paid_units"
    dpd = days_past_due("snapshot_date", "oldest_unpaid")
    return (
        spans.where(f"span_start <= span_end AND ({balance} != 0 OR due_date IS NULL)")
        .selectExpr("*", "explode(sequence(span_start, span_end)) AS month")
        .groupBy("loan_id", "last_month", *keep, "month")
        .agg(
            from_units(f"sum({balance})").alias("outstanding"),
            F.expr(
                f"min({unpaid_since('paid_units', book.settings)}) AS oldest_unpaid"
            ),
        )
        .withColumn("snapshot_date", month_end("month"))
        .withColumns(
            {
                "snapshot_id": date_key("snapshot_date"),
                "branch_code": extract_branch_code(),
                "dpd": dpd,
                "class_id": arrears_class(dpd, book.settings.arrears_thresholds),
            }
        )
        .drop("oldest_unpaid")
    )


def _monthly_balance_changes(
    book: LoanBook, live_loans: DataFrame, months: range
) -> DataFrame:
    """Aggregate the amounts due and paid by loan, due date and month.

    The schedule and all payments before the range are assigned to its first month. Each loan also
    gets a placeholder entry with a null due date, so loans with a zero balance stay in the output.
    """
    end_date = last_day_of(months[-1])
    entries = union_by_name(
        [ledger_entries(book, end_date), live_loans.select("loan_id")]
    )
    month = F.greatest(month_number("paid_date"), F.lit(months[0]))
    return (
        collapse_future_installments(entries, end_date)
        .groupBy("loan_id", "due_date", month.alias("month"))
        .agg(
            F.expr("sum(due_units) AS due_change"),
            F.expr("coalesce(sum(paid_units), 0) AS paid_change"),
        )
    )
