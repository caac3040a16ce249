"""Tests that each read-only job matches its reference SQL on generated and corrupted data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from loanbook import OnViolation, refresh_mart
from loanbook.cli import discover_jobs, accepts_mart
from loanbook.specs import build_sql
from tests.comparison import assert_same_rows, run_sql

JOBS = discover_jobs()
BOOKS = ("generated", "odd")

# Jobs that assign IDs in an unspecified order, mapped to
# (reference query for the remaining columns, columns to ignore).
JOBS_WITH_NONDETERMINISTIC_IDS = {
    "dim_client": ("client_profiles", ["client_id"]),
    "fact_installment": ("installment_rows", ["installment_id", "due_date"]),
}

TESTED_ELSEWHERE = {
    "approx_balance_quantiles",
    "approx_borrower_reach",
    "arrears_early_warning",
    "borrower_segments",
    "check_unique_keys",
    "collections_forecast",
    "headline_measures",
    "write_off_scoring",
}

# Jobs that accept a stored mart also run on one that retains every row of the corrupted book.
CASES = [
    (name, book)
    for name in sorted(JOBS.keys() - TESTED_ELSEWHERE)
    for book in (*BOOKS, "stored")
    if book in BOOKS or accepts_mart(JOBS[name])
]


@pytest.fixture(scope="module")
def folders(data_dir, odd_folder):
    return {"generated": data_dir / "sf0.01", "odd": odd_folder, "stored": odd_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected jobs and yield their futures, keyed by (job name, book).

    Jobs run concurrently because a single job leaves most cores idle.
    """
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["book"])
        for item in request.session.items
        if item.module is request.module
    ]
    sources = dict(folders)
    if any(book == "stored" for _, book in selected_cases):
        sources["stored"] = refresh_mart(
            spark, folders["odd"], on_violation=OnViolation.KEEP
        )

    def run_job(name: str, book: str):
        return JOBS[name](spark, sources[book]).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(selected_cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "book"), CASES)
def test_job_matches_reference_sql(results, folders, name, book):
    query_name, ignored_columns = JOBS_WITH_NONDETERMINISTIC_IDS.get(name, (name, []))
    expected = run_sql(folders[book], build_sql(query_name))
    assert expected.num_rows > 0
    assert_same_rows(results[name, book].result(), expected, ignored_columns)


@pytest.mark.parametrize("book", BOOKS)
@pytest.mark.parametrize("name", JOBS_WITH_NONDETERMINISTIC_IDS)
def test_ids_are_consecutive_from_one(results, name, book):
    _, (id_column, *_) = JOBS_WITH_NONDETERMINISTIC_IDS[name]
    ids = results[name, book].result()[id_column].to_pylist()
    assert sorted(ids) == list(range(1, len(ids) + 1))
