"""Static export of aggregates for external readers, with cell suppression to protect borrowers."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.files import VersionedExport
from loanbook.functions.columns import first_match
from loanbook.mart.star import MartSource, StoredMart
from loanbook.measures.evaluation import evaluate
from loanbook.measures.glossary import describe, glossary
from loanbook.plans.refresh import refresh_mart
from loanbook.scratch import new_scratch_path

PUBLISHED_MEASURES = (
    "active_loans",
    "borrowers",
    "outstanding",
    "par30_ratio",
    "par90_ratio",
    "par120_ratio",
)

_GROUP_COLS = ["snapshot_id", "branch_name", "gender"]


def report_publication(
    spark: SparkSession,
    source: MartSource,
    folder: str | PathLike | None = None,
    min_borrowers: int = 5,
    file_format: str = "csv",
) -> DataFrame:
    """Export a new version of the `figures` and `glossary` tables to `folder` and return `figures`.

    The figures cover portfolio size and risk by snapshot, branch and gender. They are read from a
    stored mart; source tables are loaded into one first. Cells with fewer than `min_borrowers`
    borrowers get status "too_few" and null values. Branch totals are public, so a single suppressed
    cell could be derived from the others. In that case the next smallest cell is also suppressed,
    with status "masking". All other cells are "published".
    """
    mart = source if isinstance(source, StoredMart) else refresh_mart(spark, source)
    window = Window.partitionBy("snapshot_id", "branch_name")
    is_small = F.col("borrowers") < min_borrowers
    is_second = (
        F.row_number().over(window.orderBy("borrowers", F.asc_nulls_last("gender")))
        == 2
    )
    status = first_match(
        [
            (is_small, "too_few"),
            (is_second & (F.count_if(is_small).over(window) == 1), "masking"),
        ],
        "published",
    )
    measure_structs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.expr(f"if(status = 'published', double({name}), NULL) AS value"),
            F.lit(describe(name).meaning).alias("description"),
        )
        for name in PUBLISHED_MEASURES
    )
    figures = (
        evaluate(mart, PUBLISHED_MEASURES, by=_GROUP_COLS)
        .withColumn("status", status)
        .select(*_GROUP_COLS, "status", F.inline(F.array(*measure_structs)))
        .select(*_GROUP_COLS, "measure", "status", "value", "description")
    )

    export = VersionedExport(
        spark, folder or new_scratch_path(spark, "pack"), file_format
    )
    export.begin_next()
    export.write(
        "figures", figures.repartition(1).sortWithinPartitions(*_GROUP_COLS, "measure")
    )
    export.write("glossary", glossary(spark).coalesce(1))
    export.finish()
    return export.read("figures", figures.schema.toDDL())
