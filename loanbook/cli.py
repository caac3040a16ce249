"""Command-line interface. See `python -m loanbook --help`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanbook.mart.star import MartSource, StoredMart, read_mart
from loanbook.measures.evaluation import measure_evaluator
from loanbook.measures.glossary import GLOSSARY, describe
from loanbook.operators.frames import create_local_df
from loanbook.operators.levels import Levels
from loanbook.plans import incremental
from loanbook.plans.control_totals import ReconciliationError
from loanbook.plans.export import DatabaseTarget, FolderTarget, export_mart
from loanbook.plans.extract import read_extract, source_extract
from loanbook.plans.loader import OnViolation, RowsRefusedError
from loanbook.plans.publication import report_publication
from loanbook.plans.refresh import load_facts, mart_full_refresh
from loanbook.plans.roll_forward import roll_forward
from loanbook.session import build_session
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.book import LoanBook, read_files
from loanbook.sources.database import DatabaseTable, read_database

_USER_ERRORS = (
    AnalysisException,
    OSError,
    ReconciliationError,
    RowsRefusedError,
    ValueError,
)

_JOB_PACKAGES = ("mart", "reports", "risk", "audits", "models")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return read-only jobs by name: public functions that require only `spark` and `source`."""
    jobs = {}
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"loanbook.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {name: job for name, job in functions if _is_job(name, job)}
    return dict(sorted(jobs.items()))


def accepts_mart(job: Callable) -> bool:
    """Return whether a job can read from a stored mart as well as from the source tables."""
    return inspect.signature(job).parameters["source"].annotation == "MartSource"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "run"
        and options.mart
        and not accepts_mart(discover_jobs()[options.job])
    ):
        parser.error(f"{options.job} works on the source tables; give --source")
    try:
        if options.command == "list":
            for name, job in discover_jobs().items():
                print(f"{name:<28}{inspect.getdoc(job).splitlines()[0]}")
        elif options.command == "describe":
            for name in options.measures or GLOSSARY:
                print(f"{name:<30}{' '.join(describe(name))}")
        else:
            _run_on_spark(options)
    except _USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_on_spark(options: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanbook").setLevel(logging.INFO)
    result = options.action(build_session(options.master), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanbook", description="Credit-portfolio analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, input_types: Sequence[str]
    ) -> argparse.ArgumentParser:
        """Add a subcommand that reads a "book", a "mart" or either.

        The action's docstring is used as the help text.
        """
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.set_defaults(action=action)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        if "book" in input_types:
            source_group.add_argument("--source", help="folder of source tables")
            source_group.add_argument(
                "--database", type=Path, help="TOML file of the JDBC connection"
            )
            source_group.add_argument(
                "--landing", help="location that `extract` wrote to"
            )
            subparser.add_argument(
                "--format", default="parquet", help="file format of --source"
            )
        if "mart" in input_types:
            source_group.add_argument("--mart", help="location of a stored mart")
        subparser.add_argument(
            "--settings", type=Path, help="TOML file of business rules"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="rows to print without --output"
        )
        return subparser

    def add_load_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, action, ["book"])
        subparser.add_argument("--mart", required=True, help="location of the mart")
        subparser.add_argument(
            "--strict", action="store_true", help="stop if any row is refused"
        )
        return subparser

    subparsers.add_parser("list", help="List the jobs that `run` offers.")
    describe_parser = subparsers.add_parser("describe", help="Say what measures mean.")
    describe_parser.add_argument(
        "measures", nargs="*", metavar="MEASURE", help="by default all of them"
    )

    add_command("run", _run, ["book", "mart"]).add_argument(
        "job", choices=discover_jobs(), metavar="JOB"
    )

    measure_parser = add_command("measure", _measure, ["book", "mart"])
    measure_parser.add_argument(
        "measures", nargs="*", metavar="MEASURE", help="by default all of them"
    )
    measure_parser.add_argument(
        "--by", nargs="*", default=["snapshot_id"], metavar="ATTRIBUTE"
    )
    measure_parser.add_argument(
        "--where",
        action="append",
        type=_filter,
        default=[],
        metavar="ATTRIBUTE=VALUE[,VALUE]",
    )
    measure_parser.add_argument(
        "--totals", action="store_true", help="add subtotals, right to left"
    )

    add_command("extract", _extract, ["book"]).add_argument(
        "--to", required=True, help="landing area"
    )

    refresh_parser = add_load_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--facts-only", action="store_true", help="keep the stored dimensions"
    )
    add_load_command("roll-forward", _roll_forward).add_argument(
        "day", type=date.fromisoformat
    )
    add_load_command("snapshots", _snapshots).add_argument(
        "days", nargs="+", type=date.fromisoformat
    )
    add_load_command("upsert-clients", _upsert_clients)

    merge_parser = add_command("merge-payments", _merge_payments, ["book"])
    merge_parser.add_argument(
        "batch", help="a name that no other batch of payments has"
    )
    merge_parser.add_argument("--mart", required=True, help="location of the mart")

    export_parser = add_command("export", _export, ["mart"])
    target_group = export_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--to", help="folder of deliveries")
    target_group.add_argument(
        "--to-database", type=Path, help="TOML file of the JDBC connection"
    )
    export_parser.add_argument(
        "--format", default="parquet", help="file format under --to"
    )
    export_parser.add_argument(
        "--replace", action="store_true", help="replace an earlier delivery"
    )

    publish_parser = add_command("publish", _publish, ["mart"])
    publish_parser.add_argument(
        "--to", required=True, help="folder of the pack's editions"
    )
    publish_parser.add_argument(
        "--min-borrowers", type=int, default=5, help="withhold smaller groups"
    )
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a report, analysis or audit."""
    return discover_jobs()[options.job](spark, _read_mart_source(spark, options))


def _measure(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Evaluate measures."""
    group_by = Levels.rollup(*options.by) if options.totals else options.by
    source = _read_mart_source(spark, options)
    result = measure_evaluator(
        spark, source, options.measures, group_by, dict(options.where)
    )
    return result.orderBy(*options.by) if options.by else result


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy the source tables to a landing area."""
    return source_extract(spark, _book(spark, options), options.to)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild a stored mart."""
    load_fn = load_facts if options.facts_only else mart_full_refresh
    return load_fn(
        spark, _book(spark, options), options.mart, _get_violation_policy(options)
    )


def _roll_forward(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Advance a stored mart to a new reporting date."""
    return roll_forward(
        spark,
        _book(spark, options),
        options.mart,
        options.day,
        _get_violation_policy(options),
    )


def _snapshots(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add or restate single dates of the loan snapshot."""
    book = _book(spark, options)
    return incremental.load_snapshots(
        spark, book, options.mart, options.days, _get_violation_policy(options)
    )


def _upsert_clients(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add and correct stored clients."""
    book = _book(spark, options)
    clients = incremental.upsert_clients(
        spark, book, options.mart, _get_violation_policy(options)
    )
    return clients.groupBy("action").count()


def _merge_payments(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the source's `repayments`, a batch of new payments, to the stored installments."""
    payments = _book(spark, options).raw("repayments")
    settings = _settings(options)
    merged = incremental.merge_payments(
        spark, payments, options.mart, options.batch, settings
    )
    result_row = (merged, read_mart(spark, options.mart).stale_snapshots)
    return create_local_df(
        spark, [result_row], "merged boolean, stale_snapshots array<date>"
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Deliver a stored mart to a folder or a database."""
    if options.to:
        target = FolderTarget(spark, options.to, options.format)
    else:
        db_config = _read_toml(options.to_database)
        target = DatabaseTarget(spark, db_config["jdbc"], db_config.get("prefix", ""))
    return export_mart(_read_stored_mart(spark, options), target, options.replace)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a pack of figures for outside readers."""
    return report_publication(
        spark, _read_stored_mart(spark, options), options.to, options.min_borrowers
    )


def _book(spark: SparkSession, options: argparse.Namespace) -> LoanBook:
    settings = _settings(options) or DEFAULT_SETTINGS
    if options.source:
        return read_files(spark, options.source, settings, options.format)
    if options.landing:
        return read_extract(spark, options.landing, settings)
    # Read credentials from a file because command-line arguments are visible to other users.
    db_config = _read_toml(options.database)
    tables = {
        name: DatabaseTable(**table_config)
        for name, table_config in db_config.get("tables", {}).items()
    }
    return read_database(spark, db_config["jdbc"], tables, settings)


def _read_stored_mart(spark: SparkSession, options: argparse.Namespace) -> StoredMart:
    return read_mart(spark, options.mart, _settings(options))


def _read_mart_source(spark: SparkSession, options: argparse.Namespace) -> MartSource:
    return _read_stored_mart(spark, options) if options.mart else _book(spark, options)


def _settings(options: argparse.Namespace) -> Settings | None:
    return (
        Settings.from_mapping(_read_toml(options.settings))
        if options.settings
        else None
    )


def _get_violation_policy(options: argparse.Namespace) -> OnViolation:
    return OnViolation.FAIL if options.strict else OnViolation.QUARANTINE


def _read_toml(path: Path) -> dict:
    return tomllib.loads(path.read_text(encoding="utf-8"))


def _filter(text: str) -> tuple[str, list[str]]:
    attribute, separator, values = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected ATTRIBUTE=VALUE")
    return attribute, values.split(",")


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        key
        for key, param in signature.parameters.items()
        if param.default is param.empty
    ]
    returns_dataframe = signature.return_annotation == "DataFrame"
    return (
        not name.startswith("_")
        and required_params == ["spark", "source"]
        and returns_dataframe
    )
