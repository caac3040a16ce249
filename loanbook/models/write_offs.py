"""Application scorecard that predicts write-offs for new loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.columns import band_index
from loanbook.ledger.entries import with_maturity
from loanbook.ledger.scope import disbursed_loans
from loanbook.mart.attribution import with_application_at_start
from loanbook.mart.dimensions import client_profiles
from loanbook.models.training import fit_and_score
from loanbook.operators.lookup import lookup_join
from loanbook.scratch import checkpoint
from loanbook.settings import WRITTEN_OFF
from loanbook.sources.book import BookSource, LoanBook, open_book

_FEATURE_COLS = (
    "branch_code",
    "product_code",
    "gender",
    "amount_band",
    "term_band",
    "tenure_band",
)


def write_off_scoring(
    spark: SparkSession, source: BookSource, score_from: date | None = None
) -> DataFrame:
    """Predict each recent loan's write-off probability with a model trained on earlier loans.

    Scores loans starting on or after `score_from`, by default from the first reporting year. Their
    actual outcome is returned for backtesting and is never used as a model input.
    """
    book = open_book(spark, source)
    loans_df = checkpoint(_build_origination_features(book))
    is_recent = F.col("start_date") >= (score_from or book.settings.history_start)
    scored_df = fit_and_score(
        loans_df.where(is_recent),
        loans_df.where(~is_recent),
        _FEATURE_COLS,
        "is_written_off",
    )
    return scored_df.selectExpr(
        "loan_id", "year(start_date) AS start_year", "is_written_off", "score"
    )


def _build_origination_features(book: LoanBook) -> DataFrame:
    """Build each loan's features as of its start date.

    Uses the application version in effect on that date. The latest version would cause target
    leakage, because delinquent loans are reassigned to recovery officers.
    """
    loans_df = with_application_at_start(
        book, disbursed_loans(book).where("start_date IS NOT NULL")
    )
    return (
        with_maturity(book, lookup_join(loans_df, client_profiles(book), "member_code"))
        .withColumns(
            {
                "is_written_off": F.col("status") == WRITTEN_OFF,
                "amount_band": F.floor(F.log2("principal")),
                "term_band": band_index(
                    "datediff(maturity, start_date)", (100, 200, 400, 800)
                ),
                "tenure_band": band_index(
                    "datediff(start_date, join_date)", (90, 365, 1095)
                ),
            }
        )
        .select("loan_id", "start_date", "is_written_off", *_FEATURE_COLS)
    )
