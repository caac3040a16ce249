"""Generate a synthetic loan book with every data quality issue the source tables allow.

Values are drawn from short lists so that ties, duplicates and boundary values are common.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

BRANCHES = ["K01", "k02", "HQ1 ", "R07", "T30", "LONG1"]
PRODUCTS = {
    "M10": "credit micro",
    "s20 ": "Méso",
    "L30": "MACRO MESO",
    "C40": None,
    "C41": "é" * 60 + "   ",
    "C42": "MICRO" + "x" * 56,
    "WIDE": "mıcro",
}
OFFICERS = [
    "101K01",
    "102k01",
    "103K02 ",
    "104K02",
    "900K01",
    "900K04",
    "TOOLONG1",
    "105HQ1",
]
MEMBERS = [f"A{number:09d}" for number in range(36)] + ["A0000000001234", ""]
POOLED_LOAN = "K01200000000000"


def make_edge_case_tables(
    seed: int = 11, loan_count: int = 260
) -> dict[str, list[tuple]]:
    builder = _EdgeCaseBookBuilder(Random(seed))
    builder.add_people_and_places()
    for loan_number in range(1, loan_count):
        builder.add_loan(loan_number)
    builder.add_special_loans()
    return dict(builder.tables)


class _EdgeCaseBookBuilder:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.pick = rng.choice
        self.tables: dict[str, list[tuple]] = defaultdict(list)
        self.last_settled: dict[str, date] = {}

    def add_people_and_places(self) -> None:
        tables, pick = self.tables, self.pick
        tables["branches"] = [(code,) for code in BRANCHES]
        tables["products"] = list(PRODUCTS.items())
        home_branches = ["K01", "k02 ", None, "ZZZ", "K01", "K02", "HQ1", "LONG1"]
        for code, branch in zip(OFFICERS, home_branches):
            tables["officers"].append(
                (code, branch, pick([None, None, "2023-01-01", "2031-01-01"]))
            )
        for code in MEMBERS:
            joined_on = pick(
                [None, "2012-03-04", "2021-09-30", "2023-12-31", "2024-01-01"]
            )
            tables["members"].append((code, joined_on))
        for code in [*MEMBERS[2:], *MEMBERS[20:], None, "NOBODY"]:
            table = pick(
                [
                    "individuals",
                    "individuals",
                    "individuals",
                    "companies",
                    "member_groups",
                ]
            )
            sex = (
                [pick(["F", "f ", "M", "m", "", "X", None])]
                if table == "individuals"
                else []
            )
            self.add(table, (self.mangled(code), *sex))

    def add_loan(self, loan_number: int) -> None:
        pick = self.pick
        branch = pick(["K01", "K01", "K02", "k02", "HQ1", "X90"])
        loan_id = f"{branch}{loan_number:012d}" + pick([""] * 30 + ["9", "  "])
        member = pick([MEMBERS[5]] * 15 + MEMBERS)
        start = date(2020, 10, 1) + timedelta(days=pick(range(0, 1520, 13)))
        start = pick(
            [start] * 8 + [date(2014, 5, 5), date(2023, 1, 1), date(2023, 9, 30)]
        )
        start = pick([start, self.last_settled.get(member, start)])
        settled_on = start + timedelta(days=pick([-5, 0, 90, 200, 200, 366, 700]))
        status = pick(
            ["DC", "DC", "DC", "dc ", "SD", "SD", "SD", "sd", "PE", "PE", "ND", "AN"]
        )
        if status.upper() != "SD" and self.random.random() < 0.9:
            settled_on = None
        self.last_settled[member] = settled_on or start
        application_id = f"D{pick([loan_number] * 9 + [1]):05d}"
        installment_amount = pick([100, 100, 2500, Decimal("333.3333"), 0, 4 * 10**8])
        installment_count = pick(range(7))
        loan = (
            application_id,
            start,
            settled_on,
            installment_amount * installment_count,
            status,
        )
        self.tables["loans"].append((loan_id, *map(self.or_null, loan)))

        for offset_days in pick(
            [[], [-3], [-3], [-9, -3], [-3, -3], [-3, 0, 150], [-3, 400]]
        ):
            version = (
                self.mangled(application_id),
                self.mangled(pick([*OFFICERS, "000K00"])),
                self.mangled(pick([*PRODUCTS, "M10", "M10", "Z99"])),
                self.mangled(pick([member] * 15 + ["NOBODY"])),
                datetime.combine(start + timedelta(days=offset_days), time(23, 30)),
            )
            self.add("applications", version)
        interval_days = pick([7, 30, 91, 365])
        for index in range(1, installment_count + 1):
            self.add_installment(
                loan_id,
                start + timedelta(days=interval_days * index),
                installment_amount,
            )

    def add_installment(
        self, loan_id: str, due_on: date, amount: Decimal | int
    ) -> None:
        pick = self.pick
        self.add("loan_schedule", (self.mangled(loan_id), due_on, amount))
        mismatched_amount = amount - Decimal(pick(["0.5", "1", "1.01", "-40"]))
        for paid in pick(
            [[amount]] * 6
            + [[], [mismatched_amount], [amount - 10, 10], [amount, -amount]]
        ):
            paid_on = due_on + timedelta(
                days=pick([-40, 0, 0, 0, 1, 30, 31, 90, 121, 400])
            )
            posted_at = datetime.combine(
                paid_on + timedelta(days=pick([0, 0, 1, 200])), time(23, 59)
            )
            recorded_loan_id = pick([self.mangled(loan_id)] * 40 + ["K09UNKNOWN", "K"])
            recorded_due_on = due_on + timedelta(days=pick([0] * 25 + [1]))
            self.add(
                "repayments",
                (recorded_loan_id, recorded_due_on, paid_on, paid, posted_at),
            )

    def add_special_loans(self) -> None:
        """Add a pooled loan and loans for branches that skip a year, close, or net to a zero balance."""
        tables = self.tables
        tables["loans"] += [
            (POOLED_LOAN, "D00001", "2020-01-01", None, 9000, "DC"),
            ("R07000000000001", None, "2022-03-01", "2023-09-30", 500, "SD"),
            ("R07000000000002", None, "2024-09-30", None, 700, "DC"),
            ("W01000000000001", None, "2023-08-01", "2024-04-15", 300, "SD"),
            ("T30000000000001", None, "2022-05-01", None, None, "DC"),
            ("T30000000000002", None, "2022-05-01", None, None, "DC"),
        ]
        tables["loan_schedule"] += [
            (POOLED_LOAN, "2023-06-30", 9000),
            ("R07000000000001", "2022-08-31", 500),
            ("R07000000000002", "2024-09-30", 700),
            ("T30000000000001", "2022-06-01", 80),
        ]
        tables["repayments"].append(
            ("T30000000000002", "2022-06-01", "2022-06-01", 80, None)
        )
        for index in range(400):
            day = date(2023, 1, 1) + timedelta(days=index // 2 * 3)
            tables["repayments"].append(
                (POOLED_LOAN, "2023-06-30", day, 20, f"{day} 09:00")
            )

    def add(self, table: str, row: tuple) -> None:
        self.tables[table] += [tuple(map(self.or_null, row))] * self.pick(
            [1] * 15 + [2, 3]
        )

    def or_null(self, value):
        return None if self.random.random() < 0.03 else value

    def mangled(self, code: str | None) -> str | None:
        return code and self.pick([code, code, code.lower(), code + "  "])
