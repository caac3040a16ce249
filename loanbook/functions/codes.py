"""Derive loan, product, officer and client attributes from core-banking codes and names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import ColumnLike, as_column, first_match

# Attribute values as displayed in the French-language report.
OTHER_SEGMENT = "AUTRE"
EMPLOYED, DEPARTED = "Actif", "Parti"
COMMERCIAL = "Commercial"
RECOVERY = "Recouvrement"
INDIVIDUAL = "Individu"
COMPANY = "Entreprise"
GROUP = "Groupe"
WOMAN = "Femme"
MAN = "Homme"
UNDETERMINED = "Indetermine"


def extract_branch_code(loan_id: ColumnLike = "loan_id") -> Column:
    """Extract the branch code from the first three characters of the loan id."""
    return as_column(loan_id).substr(1, 3)


def product_segment(name: ColumnLike, keywords: Sequence[str]) -> Column:
    """Return the first of `keywords` contained in the product name, or `OTHER_SEGMENT`.

    Matching is accent-sensitive, and case-insensitive for ASCII letters only.
    """
    name = as_column(name)
    return first_match(
        ((name.rlike(f"(?i){re.escape(keyword)}"), keyword) for keyword in keywords),
        OTHER_SEGMENT,
    )


def officer_status(departure_date: ColumnLike) -> Column:
    """Classify an officer as departed if a departure date is set, even a future one."""
    return F.when(as_column(departure_date).isNull(), EMPLOYED).otherwise(DEPARTED)


def officer_role(officer_code: ColumnLike, recovery_officers: Sequence[str]) -> Column:
    """Classify an officer's role as recovery or commercial.

    Recovery officers take over delinquent loans, so their portfolio risk does not reflect their
    own lending.
    """
    is_recovery = as_column(officer_code).isin(list(recovery_officers))
    return F.when(is_recovery, RECOVERY).otherwise(COMMERCIAL)


def client_gender(client_type: ColumnLike, sex: ColumnLike) -> Column:
    """Return the gender for individuals, or the client type for companies and groups."""
    client_type = as_column(client_type)
    sex = as_column(sex)
    return first_match(
        [
            (client_type != INDIVIDUAL, client_type),
            (sex == "F", WOMAN),
            (sex == "M", MAN),
        ],
        UNDETERMINED,
    )
