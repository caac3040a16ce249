"""Metadata published with a mart: the settings it was built with and its stale snapshots."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from loanbook.settings import Settings
from loanbook.store import TableStore

logger = logging.getLogger(__name__)

# Settings grouped by the stored tables they affect. All others only affect how reports read them.
SEED_RULES = ("snapshot_dates", "arrears_thresholds")
DIMENSION_RULES = (
    "calendar_start",
    "calendar_end",
    "branch_labels",
    "recovery_officers",
    "segment_keywords",
)
FACT_RULES = (
    "installments_from",
    "cutoff",
    "stock_statuses",
    "flow_statuses",
    "tolerance",
)
STORED_RULES = (*SEED_RULES, *DIMENSION_RULES, *FACT_RULES)

# These advance as reporting dates are added, so a settings file soon lags behind its mart.
ROLL_FORWARD_RULES = ("snapshot_dates", "calendar_end", "cutoff")


def has_settings(store: TableStore) -> bool:
    return "settings" in store.notes


def record_settings(store: TableStore, settings: Settings) -> None:
    store.notes["settings"] = settings.to_mapping()


def stored_settings(store: TableStore) -> Settings:
    if not has_settings(store):
        raise FileNotFoundError(
            f"there is no mart with recorded settings at {store.location}"
        )
    return Settings.from_mapping(store.notes["settings"])


def require_matching_settings(
    store: TableStore, settings: Settings, names: Iterable[str]
) -> None:
    """Raise `ValueError` if any named setting differs from its stored value.

    This prevents mixing rows built with different settings.
    """
    stored = stored_settings(store)
    if mismatched := [
        name for name in names if getattr(stored, name) != getattr(settings, name)
    ]:
        details = ", ".join(
            f"{name} = {stored.to_mapping()[name]}" for name in mismatched
        )
        raise ValueError(
            f"the mart was built with {details}; use that in the settings,"
            " or start afresh with create_mart"
        )


def stale_snapshots(store: TableStore) -> list[date]:
    """Return the reporting dates whose loan snapshot lacks payments already in the installments."""
    return [date.fromisoformat(day) for day in store.notes.get("stale_snapshots", [])]


def record_stale_snapshots(store: TableStore, dates: Iterable[date]) -> None:
    store.notes["stale_snapshots"] = sorted({day.isoformat() for day in dates})


def warn_if_stale(store: TableStore) -> None:
    if dates := stale_snapshots(store):
        dates_str = ", ".join(map(str, dates))
        logger.warning(
            "the snapshots of %s lack merged payments; load them again", dates_str
        )
