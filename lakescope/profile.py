"""Profile a live lake through the Spark catalog: one table, one database, one catalog.

These are the user-facing entry points. Each describes the tables through
the session's catalog, lists their roots on executors, replays commit logs
where present, and returns a dict of named report DataFrames. With a
``store`` the results are also upserted into the bookkeeping tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescope import schemas
from lakescope.functions.numeric import millions
from lakescope.operators.stats import row_count_millions
from lakescope.plans import profiles as PR
from lakescope.sinks.bookkeeping import BookkeepingStore
from lakescope.sources import catalog as live
from lakescope.sources.tables import live_row_counts, read_table


class TableNotDescribed(LookupError):
    """The named table could not be described."""


def profile_table(
    spark: SparkSession,
    database: str,
    table: str,
    store: BookkeepingStore | None = None,
    strict: bool = False,
    catalog: str | None = None,
    filesystem=None,
) -> dict[str, DataFrame]:
    """Row count, table details, file details, partition count, skew and
    vacuum reports of one table; file statistics are upserted with a store."""
    cat = catalog or live.current_catalog(spark)
    qualified = f"{cat}.{database}.{table}"
    gathered = live.table_details(spark, [qualified], filesystem)
    described = gathered["details"].select("format", "location").collect()
    if not described:
        reasons = [r["message"] for r in gathered["errors"].collect()]
        raise TableNotDescribed(f"{qualified}: {'; '.join(reasons) or 'not a table'}")
    snap = PR.Snapshot(
        details=gathered["details"], listing=PR.materialise(gathered["listing"]), errors=gathered["errors"]
    )
    fmt, location = described[0]["format"], described[0]["location"]
    if fmt == "delta":
        counts, unread = live_row_counts(spark, [location], filesystem)
        snap.errors = snap.errors.unionByName(unread).distinct()
        row_count = counts.select(millions("row_count").alias("RowCountInMM"))
    else:
        row_count = row_count_millions(read_table(spark, table=qualified))
    return PR.profile_table_reports(snap, database, table, row_count, store, strict)


def profile_database(
    spark: SparkSession,
    database: str,
    store: BookkeepingStore | None = None,
    catalog: str | None = None,
    filesystem=None,
) -> dict[str, DataFrame]:
    """Statistics of every table of one database, the top 10 and the errors."""
    snap = PR.Snapshot.from_catalog(spark, catalog, [database], filesystem)
    return PR.profile_database_reports(snap, store, database)


def profile_catalog(
    spark: SparkSession, catalog: str | None = None, store: BookkeepingStore | None = None
) -> dict[str, DataFrame]:
    """Databases and tables of one catalog, and stored tables per database.

    Only catalog listings are needed: no table is described or listed.
    """
    cat = catalog or live.current_catalog(spark)
    snap = PR.Snapshot(
        details=spark.createDataFrame([], schemas.DETAILS),
        databases=live.list_databases(spark, cat),
        tables=live.catalog_tables(spark, cat),
    )
    return PR.profile_catalog_reports(snap, store, cat)


def profile_lake(
    spark: SparkSession, catalog: str | None = None, databases: list[str] | None = None, filesystem=None
) -> dict[str, DataFrame]:
    """Every table of the catalog (or of the named databases) at once."""
    snap = PR.Snapshot.from_catalog(spark, catalog, databases, filesystem)
    reports = PR.profile_lake_reports(snap)
    reports["errors"] = reports["errors"].unionByName(snap.errors).dropDuplicates(["object", "stage"])
    return reports
