"""The lender's business rules: reporting dates, code lists and thresholds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from datetime import date, timedelta
from decimal import Decimal
from typing import Any

from loanbook.functions.dates import to_month_number

# Loan status codes of the core-banking system.
OPEN = "DC"
SETTLED = "SD"
WRITTEN_OFF = "PE"
UNDISBURSED = "ND"


def _default_branch_names() -> dict[str, str]:
    branch_names = {f"K{number:02d}": f"Agence {number:02d}" for number in range(1, 11)}
    return {**branch_names, "HQ1": "Siege (DG)"}


@dataclass(frozen=True)
class Settings:
    """Job configuration that cannot be derived from the source data. Codes are upper case.

    Attributes:
        snapshot_dates: Reporting dates at which the portfolio is rebuilt, oldest first.
        calendar_start: First day of the calendar dimension.
        calendar_end: Last day of the calendar dimension.
        installments_from: First due date in the installment fact table.
        cutoff: Last due date and last payment date included in the installment fact table.
        stock_statuses: Loan statuses eligible for the live portfolio.
        flow_statuses: Loan statuses included in production and collections.
        tolerance: Maximum shortfall, in francs, for an installment to still count as paid.
        arrears_thresholds: Days past due beyond which a loan is in PAR 30, PAR 90 and PAR 120.
        ytd_last_month: Last month included in year-to-date comparisons.
        branch_labels: Anonymized label per branch code. Unmapped branches fall back to their code.
        recovery_officers: Officers who take over delinquent loans. Not flagged in the source data.
        segment_keywords: Segment keywords matched against product names, in priority order.
        decimal_separator: Used by the measures that return text.
    """

    snapshot_dates: tuple[date, ...] = (
        date(2022, 9, 30),
        date(2023, 9, 30),
        date(2024, 9, 30),
    )
    calendar_start: date = date(2015, 1, 1)
    calendar_end: date = date(2025, 12, 31)
    installments_from: date = date(2021, 1, 1)
    cutoff: date = date(2024, 9, 30)
    stock_statuses: tuple[str, ...] = (OPEN, SETTLED)
    flow_statuses: tuple[str, ...] = (OPEN, SETTLED, WRITTEN_OFF)
    tolerance: Decimal = Decimal(1)
    arrears_thresholds: tuple[int, int, int] = (30, 90, 120)
    ytd_last_month: int = 9
    branch_labels: Mapping[str, str] = field(default_factory=_default_branch_names)
    recovery_officers: tuple[str, ...] = ("900K01", "900K04")
    segment_keywords: tuple[str, ...] = ("MICRO", "MESO", "MACRO")
    decimal_separator: str = ","

    def __post_init__(self) -> None:
        if not self.snapshot_dates or not _is_strictly_increasing(self.snapshot_dates):
            raise ValueError(
                "snapshot_dates must be one or more different dates, oldest first"
            )
        if len(self.arrears_thresholds) != 3 or not _is_strictly_increasing(
            (0, *self.arrears_thresholds)
        ):
            raise ValueError(
                "arrears_thresholds must be three rising, positive numbers of days"
            )
        if (
            not self.calendar_start
            <= self.installments_from
            <= self.cutoff
            <= self.calendar_end
        ):
            raise ValueError(
                "installments_from and cutoff must lie in the calendar, in that order"
            )
        if (
            self.snapshot_dates[0] < self.calendar_start
            or self.latest_snapshot > self.calendar_end
        ):
            raise ValueError(
                "snapshot_dates must lie between calendar_start and calendar_end"
            )
        if self.tolerance < 0:
            raise ValueError("tolerance must not be negative")
        if not 1 <= self.ytd_last_month <= 12:
            raise ValueError("ytd_last_month must be from 1 to 12")

    @property
    def latest_snapshot(self) -> date:
        return self.snapshot_dates[-1]

    @property
    def history_start(self) -> date:
        """First day of the monthly and daily series: 1 January of the first reporting year."""
        return date(self.snapshot_dates[0].year, 1, 1)

    @property
    def history_months(self) -> range:
        """Month numbers of all complete months from `history_start` to the latest snapshot."""
        day_after = self.latest_snapshot + timedelta(days=1)
        return range(to_month_number(self.history_start), to_month_number(day_after))

    @property
    def production_periods(self) -> list[tuple[date, date]]:
        """Start and end dates of the lending period ending at each snapshot.

        A period starts on 1 January, or on the day after an earlier snapshot of the same year, so
        that no loan belongs to two periods.
        """
        periods = []
        earliest_start = date.min
        for snapshot in self.snapshot_dates:
            periods.append((max(earliest_start, date(snapshot.year, 1, 1)), snapshot))
            earliest_start = snapshot + timedelta(days=1)
        return periods

    def snapshot_of_year(self, year: int) -> date | None:
        """Return the year's snapshot date, or None if it does not have exactly one."""
        matches = [day for day in self.snapshot_dates if day.year == year]
        return matches[0] if len(matches) == 1 else None

    def changes_for_snapshots(self, dates: Iterable[date]) -> dict[str, Any]:
        """Return the settings overrides needed to add the given reporting dates."""
        all_dates = tuple(sorted({*self.snapshot_dates, *dates}))
        year_end = date(all_dates[-1].year, 12, 31)
        calendar_end = (
            self.calendar_end if all_dates[-1] <= self.calendar_end else year_end
        )
        return {"snapshot_dates": all_dates, "calendar_end": calendar_end}

    def to_mapping(self) -> dict[str, Any]:
        """Serialize the settings to a JSON-compatible dict. Inverse of `from_mapping`."""
        return {f.name: _serialize_value(getattr(self, f.name)) for f in fields(self)}

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed TOML or JSON document, using defaults for missing keys."""
        unknown_keys = set(values) - {f.name for f in fields(cls)}
        if unknown_keys:
            raise ValueError(f"unknown settings: {sorted(unknown_keys)}")
        return cls(
            **{
                name: _deserialize_value(getattr(cls(), name), value)
                for name, value in values.items()
            }
        )


def _serialize_value(value: Any) -> Any:
    match value:
        case tuple() | list():
            return [_serialize_value(item) for item in value]
        case Mapping():
            return dict(value)
        case date() | Decimal():
            return str(value)
    return value


def _deserialize_value(default: Any, value: Any) -> Any:
    match default:
        case tuple():
            return tuple(_deserialize_value(default[0], item) for item in value)
        case date():
            return date.fromisoformat(str(value))
        case Decimal():
            return Decimal(str(value))
    return value


def _is_strictly_increasing(values: tuple) -> bool:
    return all(prev < curr for prev, curr in zip(values, values[1:]))


DEFAULT_SETTINGS = Settings()
