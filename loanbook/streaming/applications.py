"""Track each application's current officer, product and member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanbook.mart.attribution import latest_applications
from loanbook.sources.schemas import SOURCE_SCHEMAS
from loanbook.store import Field, Table, TableStore
from loanbook.streaming.runner import Location, keep_current, open_table_store
from loanbook.streaming.upserts import BATCH_ID, read_current_rows, upsert

CURRENT_APPLICATIONS = Table(
    "current_applications",
    (
        *(Field(name, dtype) for name, dtype in SOURCE_SCHEMAS["applications"].items()),
        Field("versions", "bigint"),
        BATCH_ID,
    ),
    grain=("application_ref",),
    partition_by=BATCH_ID.name,
)


def track_latest_applications(
    applications: DataFrame, location: Location, every: str | None = None
) -> StreamingQuery:
    """Upsert each application's latest version; a late-arriving older one does not overwrite it.

    Runs the batch logic as a streaming aggregation that emits only changed applications. State
    holds one row per application, so a large loan book needs the RocksDB state store, which is
    used unless the session configures another provider.
    """

    def init_tables(store: TableStore) -> None:
        store.clear(CURRENT_APPLICATIONS)

    def apply_batch(store: TableStore, updates_df: DataFrame, batch_id: int) -> None:
        upsert(store, CURRENT_APPLICATIONS, updates_df, batch_id)

    table_store = open_table_store(applications.sparkSession, location, init_tables)
    return keep_current(
        latest_applications(applications), table_store, apply_batch, every
    )


def read_latest_applications(spark: SparkSession, location: Location) -> DataFrame:
    return read_current_rows(TableStore(spark, location), CURRENT_APPLICATIONS)
