"""The three profiles: one table, one database, one catalog, plus the whole lake.

A profile takes a ``Snapshot`` of the lake's metadata (descriptions, storage
listing, catalog listings) and returns a dict of named, lazy report
DataFrames. A snapshot comes from a metadata export or from the live catalog
and storage (``lakescope.sources``). The file inventory is materialised once
per profile with a reliable checkpoint, so all reports agree, storage is
listed once, and a lost executor only re-reads the checkpoint.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakescope import schemas
from lakescope.functions import paths as P
from lakescope.operators import catalog as C
from lakescope.operators import inventory as I
from lakescope.operators import reconcile as R
from lakescope.operators import stats as S
from lakescope.plans import bookkeeping as B
from lakescope.plans.maintenance import row_counts
from lakescope.plans.statements import GB, MB, half_up
from lakescope.session import new_run_dir, work_dir
from lakescope.sinks.bookkeeping import BookkeepingStore
from lakescope.sources import catalog as live
from lakescope.sources.exports import LakeExport

PROFILE_TABLE_DATABASE = "telemetry"
PROFILE_TABLE = "device_readings"
#: Reports written, and databases profiled, at the same time.
REPORTS_AT_ONCE, DATABASES_AT_ONCE = 4, 4


@dataclass
class Snapshot:
    """Metadata of a lake as one profiling run sees it."""

    details: DataFrame
    listing: DataFrame | None = None
    databases: DataFrame | None = None
    tables: DataFrame | None = None

    errors: DataFrame | None = None

    @classmethod
    def from_export(cls, spark: SparkSession, folder: str) -> Snapshot:
        ex = LakeExport(spark, folder)
        return cls(details=ex.details, listing=ex.listing, databases=ex.databases, tables=ex.catalog_tables)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, catalog: str | None = None, databases: list[str] | None = None, filesystem=None
    ) -> Snapshot:
        """Describe the catalog's tables and list their roots on storage, once.

        The listing is checkpointed so every report reads the same files.
        """
        cat = catalog or live.current_catalog(spark)
        dbs = live.list_databases(spark, cat)
        wanted = databases or [r["databaseName"] for r in dbs.collect()]
        tables = live.catalog_tables(spark, cat).where(
            F.col("namespace").isin(*wanted) | (F.col("namespace") == "")
        )
        names = [
            f"{cat}.{r['namespace']}.{r['tableName']}"
            for r in C.persistent_only(tables).collect()
        ]
        gathered = live.table_details(spark, names, filesystem)
        return cls(
            details=gathered["details"],
            listing=materialise(gathered["listing"]),
            databases=dbs,
            tables=tables,
            errors=gathered["errors"],
        )


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def trimmed_files(listing: DataFrame) -> DataFrame:
    """Files of a listing with roots spelt without a trailing '/', keeping only
    the columns the profiles read, so the scan and the checkpoint stay narrow."""
    narrow = listing.where(P.is_file()).select("path", "size", P.trim_slash("tablePath").alias("tablePath"))
    return narrow.dropDuplicates(["tablePath", "path"])


# ------------------------------------------------------------------ table


def profile_table_reports(
    snap: Snapshot,
    database: str,
    table: str,
    row_count: DataFrame | None = None,
    store: BookkeepingStore | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Six reports on one table, plus a one-row summary and an errors frame.

    ``row_count`` is the report of the table's rows in millions, counted by the caller.

    Only the named table's root is read from the listing: the filter on the
    root's two spellings is pushed into the listing scan. ``strict`` counts
    only first-level key=value directories as partitions.
    """
    spark = snap.details.sparkSession
    detail = S.distinct_details(
        snap.details.where((F.col("dbname") == database) & (S.short_name() == table))
    )
    found = detail.select("location").distinct().collect()  # namesakes in several catalogs
    errors = spark.createDataFrame([], schemas.ERRORS)
    if not found:
        errors = spark.createDataFrame(
            [(f"{database}.{table}", "describe", "no table description was found")], schemas.ERRORS
        )
    roots = sorted({r["location"].removesuffix("/") for r in found if r["location"]})
    spellings = [s for root in roots for s in (root, root + "/")]
    listing = snap.listing.where(F.col("tablePath").isin(spellings)) if spellings else snap.listing.limit(0)
    files = materialise(trimmed_files(listing))
    listed = files.select("tablePath").distinct()
    empty = spark.createDataFrame([(root,) for root in roots], "tablePath string").join(listed, "tablePath", "left_anti")
    message = F.lit("the table root lists no files").alias("message")
    errors = errors.unionByName(empty.select(F.col("tablePath").alias("object"), F.lit("list").alias("stage"), message))
    stats = S.table_stats(detail)
    file_stats = I.file_stats(files, strict)
    totals = S.storage_totals(files)
    parts = S.partition_count(files, by_table=True, strict=strict)
    summary = (
        stats.withColumn("tablePath", P.trim_slash("location"))
        .join(parts, "tablePath", "left")
        .join(totals.withColumnRenamed("sizeInGB", "totalFileSize").withColumnRenamed("numFiles", "totalFileCount"),
              "tablePath", "left")
        .select(
            "dbname",
            "table_name",
            "format",
            "location",
            "sizeInGB",
            "numFiles",
            "avgFileSizeInMB",
            "partitionFlag",
            F.coalesce("partitions_count", F.lit(0)).cast("long").alias("partitions_count"),
            F.coalesce("totalFileSize", F.lit(0.0)).alias("totalFileSize"),
            F.coalesce("totalFileCount", F.lit(0)).cast("long").alias("totalFileCount"),
        )
    )
    reports = {
        "summary": summary,
        "table_details": stats,
        "file_details": S.files_by_size(files),
        "partition_count": S.partition_count(files, strict=strict),
        "partition_skew": S.partition_skew(files, strict),
        "vacuum": S.vacuum_opportunities(stats, totals),
        "errors": errors if snap.errors is None else errors.unionByName(snap.errors),
    }
    if row_count is not None:
        reports["row_count"] = row_count
    if store is not None:
        reports["stored_file_stats"] = store.upsert_partitioned(
            B.TBL_FILE_DETAILS, file_stats, B.FILE_KEYS, "tablePath"
        )
        reports["stored_files_per_table"] = S.files_per_table(reports["stored_file_stats"])
    return reports


PROFILE_TABLE_SQL = f"""WITH d AS (
  SELECT DISTINCT * FROM table_details
  WHERE dbname = '{PROFILE_TABLE_DATABASE}' AND split_part(name, '.', -1) = '{PROFILE_TABLE}'
),
f AS (
  SELECT DISTINCT ON (tp, path) regexp_replace(tablePath, '/$', '') AS tp, path, size
  FROM fs_listing WHERE size > 0 OR NOT ends_with(name, '/')
),
fs AS (
  SELECT tp, path, size, CASE WHEN starts_with(path, tp || '/')
                              THEN split_part(substr(path, length(tp) + 2), '/', 1) END AS sub FROM f
),
agg AS (
  SELECT tp, count(*) AS n, sum(size) AS bytes,
         count(DISTINCT sub) FILTER (WHERE NOT (coalesce(ends_with(sub, 'parquet'), false) OR coalesce(sub = '_delta_log', false))) AS parts
  FROM fs GROUP BY tp
)
SELECT dbname, split_part(name, '.', -1) AS table_name, format, location,
       {half_up('sizeInBytes', GB, 1000)} AS sizeInGB,
       numFiles,
       {half_up('sizeInBytes', MB + ' * numFiles', 100)} AS avgFileSizeInMB,
       CASE WHEN len(partitionColumns) > 0 THEN 1 ELSE 0 END::INTEGER AS partitionFlag,
       coalesce(agg.parts, 0) AS partitions_count,
       coalesce({half_up('agg.bytes', GB, 1000)}, 0.0) AS totalFileSize,
       coalesce(agg.n, 0) AS totalFileCount
FROM d LEFT JOIN agg ON agg.tp = regexp_replace(d.location, '/$', '')"""


def save_reports(reports: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write every report as Parquet below ``folder``, several at a time, and return them as stored."""

    def save(name: str) -> DataFrame:
        reports[name].write.parquet(f"{folder}/{name}")
        return reports[name].sparkSession.read.schema(reports[name].schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        return dict(zip(reports, pool.map(save, reports), strict=True))


def profile_table(spark: SparkSession, folder: str, reports_root: str | None = None) -> DataFrame:
    """Profile the telemetry.device_readings table of an export and return its summary row.

    All reports, the row count among them, are kept below ``reports_root``, by
    default a fresh folder below the session's shared work folder.
    """
    ex, snap = LakeExport(spark, folder), Snapshot.from_export(spark, folder)
    named = (F.col("dbname") == PROFILE_TABLE_DATABASE) & (S.short_name() == PROFILE_TABLE)
    counts = row_counts(ex.details.where(named), ex.log_actions, ex.file_blocks)
    reports = profile_table_reports(snap, PROFILE_TABLE_DATABASE, PROFILE_TABLE, counts.select("location", "row_count", "RowCountInMM"))
    return save_reports(reports, reports_root or new_run_dir(spark, "table-profile"))["summary"]


# ------------------------------------------------------------------ lake


def profile_lake_reports(snap: Snapshot) -> dict[str, DataFrame]:
    """Profile every described table at once from one materialised inventory."""
    files = materialise(trimmed_files(snap.listing))
    stats = S.table_stats(S.distinct_details(snap.details))
    totals = S.storage_totals(files)
    return {
        "vacuum": S.vacuum_opportunities(stats, totals),
        "table_stats": stats,
        "partition_skew": S.partition_skew(files),
        "storage_totals": totals,
        "errors": R.listing_errors(snap.details, snap.listing),
    }


PROFILE_LAKE_SQL = f"""WITH d AS (SELECT DISTINCT * FROM table_details),
f AS (
  SELECT DISTINCT ON (tp, path) regexp_replace(tablePath, '/$', '') AS tp, path, size
  FROM fs_listing WHERE size > 0 OR NOT ends_with(name, '/')
),
agg AS (SELECT tp, count(*) AS n, sum(size) AS bytes FROM f GROUP BY tp)
SELECT dbname, split_part(name, '.', -1) AS table_name, format, location,
       {half_up('sizeInBytes', GB, 1000)} AS tableSize,
       numFiles AS tableFileCount,
       {half_up('agg.bytes', GB, 1000)} AS totalFileSize,
       agg.n AS totalFileCount
FROM d JOIN agg ON agg.tp = regexp_replace(d.location, '/$', '')"""


def profile_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Current size and files of every described table beside all it holds on storage."""
    return profile_lake_reports(Snapshot.from_export(spark, folder))["vacuum"]


# ------------------------------------------------------------------ database


def profile_database_reports(
    snap: Snapshot, store: BookkeepingStore | None, database: str
) -> dict[str, DataFrame]:
    """Statistics of every described table of one database, upserted into
    tbl_details when a store is given (the top 10 then ranks everything stored
    so far; without a store, this run's tables only).

    Listed tables without a description are reported in ``errors`` and
    skipped. A snapshot from the live catalog already knows its views and
    failed describes; for an export, views cannot be told apart and are
    reported too.
    """
    details = snap.details.where(F.col("dbname") == database)
    stats = B.one_stats_row_per_table(B.current_table_stats(details))
    stored = store.upsert(B.TBL_DETAILS, stats, B.STATS_KEYS, check=False) if store is not None else stats
    reports = {
        "table_stats": stats,
        "profiled_table_count": S.distinct_details(details).agg(F.count(F.lit(1)).alias("table_count")),
        "stored": stored,
        "top_tables": S.top_tables(stored, 10),
    }
    if snap.errors is not None:
        reports["errors"] = snap.errors
    elif snap.tables is not None:
        listed = snap.tables.where(F.col("namespace") == database)
        reports["errors"] = R.describe_errors(listed, details)
    return reports


def profile_database(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Profile the 'default' database of an export; return tbl_details after the upsert."""
    ex = LakeExport(spark, folder)
    store = B.open_store(spark, store_root)
    store.attach(B.TBL_DETAILS, ex.path("stored_table_stats"), schemas.TABLE_STATS)
    snap = Snapshot.from_export(spark, folder)
    return profile_database_reports(snap, store, B.PROFILE_DATABASE)["stored"]


def profile_databases_at_once(snap: Snapshot, store: BookkeepingStore, at_once: int = DATABASES_AT_ONCE) -> DataFrame:
    """Profile every described database in a run of its own, ``at_once`` side by side, and return tbl_details after all of them.

    Each run commits its own upsert, so a run that fails loses nothing of the others.
    """
    names = [r.dbname for r in snap.details.select("dbname").distinct().collect()]
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda name: profile_database_reports(snap, store, name), names))
    return store.read(B.TBL_DETAILS)


def concurrent_database_profiles(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Profile all databases of an export at the same time into one statistics table."""
    ex = LakeExport(spark, folder)
    store = B.open_store(spark, store_root)
    store.attach(B.TBL_DETAILS, ex.path("stored_table_stats"), schemas.TABLE_STATS)
    return profile_databases_at_once(Snapshot.from_export(spark, folder), store)


# ------------------------------------------------------------------ catalog


def profile_catalog_reports(
    snap: Snapshot, store: BookkeepingStore | None, catalog: str
) -> dict[str, DataFrame]:
    """Inventory one catalog's databases and tables into db_details and
    db_tables (with a store), and count stored tables per database."""
    databases = C.databases_of(snap.databases, catalog)
    tables = C.stored_table_pairs(snap.tables, catalog)
    if store is None:
        stored_dbs, stored_tables = B.databases_source(databases, 0), tables
    else:
        stored_dbs = store.upsert(B.DB_DETAILS, B.databases_source(databases, 0), B.DB_KEYS)
        stored_tables = store.upsert(B.DB_TABLES, tables, B.TABLE_KEYS, check=False)
    return {
        "databases": databases,
        "tables": tables,
        "stored_databases": stored_dbs,
        "stored_tables": stored_tables,
        "tables_per_database": S.tables_per_database(stored_tables),
    }


def profile_catalog(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Profile the 'hive_metastore' catalog of an export; return stored tables per database."""
    ex = LakeExport(spark, folder)
    store = B.open_store(spark, store_root)
    store.attach(B.DB_DETAILS, ex.path("stored_databases"), schemas.DB_DETAILS)
    store.attach(B.DB_TABLES, ex.path("stored_tables"), schemas.TABLES)
    snap = Snapshot.from_export(spark, folder)
    return profile_catalog_reports(snap, store, B.PROFILE_CATALOG)["tables_per_database"]

