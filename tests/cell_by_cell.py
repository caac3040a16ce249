"""Brute-force reference for the numeric measures that refilters the rows for every value."""

from __future__ import annotations

from dataclasses import dataclass

# Maps each attribute to its allowed values.
FilterContext = dict[str, list]

STOCK = "fact_loan_snapshot"
PRODUCTION = "fact_disbursement"
INSTALLMENTS = "fact_installment"


@dataclass
class ReferenceEvaluator:
    facts: dict[str, list[dict]]
    snapshots: list[dict]

    def measures(self, context: FilterContext) -> dict[str, float | None]:
        loans = self._rows(STOCK, context)
        prior_year = self._year_before(context)
        balances = sorted((loan["outstanding"] for loan in loans), reverse=True)
        top_balances = [balance for balance in balances if balance >= balances[:10][-1]]
        ytd = {**context, "month": list(range(1, 10))}

        def sum_outstanding(base_context: FilterContext = context, **overrides):
            return self._sum(STOCK, "outstanding", {**base_context, **overrides})

        values = {
            "outstanding": sum_outstanding(),
            "original_principal": self._sum(STOCK, "principal", context),
            "active_loans": len(loans) or None,
            "borrowers": len({loan["member_code"] for loan in loans}) or None,
            "officer_count": len({loan["officer_code"] for loan in loans}) or None,
            "par30_amount": sum_outstanding(is_par30=[True]),
            "par90_amount": sum_outstanding(is_par90=[True]),
            "par120_amount": sum_outstanding(is_par120=[True]),
            "outstanding_prior_year": sum_outstanding(prior_year),
            "disbursed_loans": len(self._rows(PRODUCTION, context)) or None,
            "disbursed_amount": self._sum(PRODUCTION, "disbursed", context),
            "lost_production": self._sum(
                PRODUCTION, "disbursed", {**context, "is_written_off": [True]}
            ),
            "principal_due": self._sum(INSTALLMENTS, "principal_due", context),
            "principal_collected": self._sum(
                INSTALLMENTS, "principal_collected", context
            ),
            "principal_due_ytd": self._sum(INSTALLMENTS, "principal_due", ytd),
            "principal_collected_ytd": self._sum(
                INSTALLMENTS, "principal_collected", ytd
            ),
        }
        values["healthy_amount"] = _null_safe_subtract(
            values["outstanding"], values["par30_amount"]
        )
        values["outstanding_change"] = _null_safe_subtract(
            values["outstanding"], values["outstanding_prior_year"]
        )
        ratios = {
            "avg_outstanding_per_loan": (values["outstanding"], values["active_loans"]),
            "avg_outstanding_per_officer": (
                values["outstanding"],
                values["officer_count"],
            ),
            "par30_ratio": (values["par30_amount"], values["outstanding"]),
            "par90_ratio": (values["par90_amount"], values["outstanding"]),
            "par120_ratio": (values["par120_amount"], values["outstanding"]),
            "healthy_ratio": (values["healthy_amount"], values["outstanding"]),
            "women_share": (sum_outstanding(gender=["Femme"]), values["outstanding"]),
            "top10_concentration": (sum(top_balances), values["outstanding"]),
            "outstanding_growth": (
                values["outstanding_change"],
                values["outstanding_prior_year"],
            ),
            "par30_ratio_prior_year": (
                sum_outstanding(prior_year, is_par30=[True]),
                sum_outstanding(prior_year),
            ),
            "production_loss_ratio": (
                values["lost_production"],
                values["disbursed_amount"],
            ),
            "repayment_rate": (values["principal_collected"], values["principal_due"]),
            "repayment_rate_ytd": (
                values["principal_collected_ytd"],
                values["principal_due_ytd"],
            ),
        }
        values |= {
            name: (
                numerator / denominator
                if numerator is not None and denominator
                else None
            )
            for name, (numerator, denominator) in ratios.items()
        }
        return {
            name: value if value is None else float(value)
            for name, value in values.items()
        }

    def _rows(self, fact: str, context: FilterContext) -> list[dict]:
        if fact != INSTALLMENTS and len(_filter_rows(self.snapshots, context)) != 1:
            return []
        return _filter_rows(self.facts[fact], context)

    def _sum(self, fact: str, column: str, context: FilterContext):
        values = [
            row[column] for row in self._rows(fact, context) if row[column] is not None
        ]
        return sum(values) if values else None

    def _year_before(self, context: FilterContext) -> FilterContext:
        years = {
            snapshot["snapshot_year"]
            for snapshot in _filter_rows(self.snapshots, context)
        }
        non_snapshot_filters = {
            name: values
            for name, values in context.items()
            if name not in self.snapshots[0]
        }
        return {
            **non_snapshot_filters,
            "snapshot_year": [years.pop() - 1] if len(years) == 1 else [],
        }


def _filter_rows(rows: list[dict], context: FilterContext) -> list[dict]:
    """Return the rows matching `context`, ignoring filters on attributes they do not have."""
    return [
        row
        for row in rows
        if all(row[col] in context[col] for col in context if col in row)
    ]


def _null_safe_subtract(left, right):
    return None if left is None and right is None else (left or 0) - (right or 0)
