"""Reports over catalog listings and table descriptions.

Jobs take a session and a metadata export folder. ``*_SQL`` constants state
each result in plain SQL over the export's relations for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakescope.functions import paths as P
from lakescope.operators import catalog as C
from lakescope.operators import inventory as I
from lakescope.operators import reconcile as R
from lakescope.operators import stats as S
from lakescope.plans.statements import TABLE_STATS_COLUMNS, half_up
from lakescope.sources.exports import LakeExport

# Table properties that govern how long removed files and log entries are kept.
RETENTION_PROPERTIES = ("delta.deletedFileRetentionDuration", "delta.logRetentionDuration")

# Parameters of the single-catalog, single-database and single-table jobs.
CATALOG = "main"
DATABASE = "analytics"
DATABASE_CATALOG = "hive_metastore"
TABLE_DATABASE = "telemetry"
TABLE = "device_readings"
SMALL_FILE_MB = 16


# --------------------------------------------------------------------- SQL

TABLE_STATS_SQL = f"""SELECT {TABLE_STATS_COLUMNS}
FROM (SELECT DISTINCT * FROM table_details)"""

LIST_DATABASES_SQL = f"""SELECT databaseName, catalogName FROM catalog_databases
WHERE catalogName = '{CATALOG}'"""

LIST_TABLES_SQL = f"""SELECT DISTINCT namespace AS database, tableName FROM catalog_tables
WHERE catalogName = '{DATABASE_CATALOG}' AND namespace = '{DATABASE}' AND NOT isTemporary"""

CATALOG_TABLES_ALL_SQL = """SELECT DISTINCT catalogName, namespace AS database, tableName
FROM catalog_tables WHERE NOT isTemporary AND namespace <> ''"""

NAMESAKE_COLLISIONS_SQL = """SELECT namespace AS database, tableName, list_sort(list(DISTINCT catalogName)) AS catalogs
FROM catalog_tables WHERE NOT isTemporary AND namespace <> ''
GROUP BY ALL HAVING count(DISTINCT catalogName) > 1"""

CATALOG_STORAGE_SUMMARY_SQL = """WITH t AS (
  SELECT DISTINCT catalogName, namespace, tableName FROM catalog_tables
  WHERE NOT isTemporary AND namespace <> ''
),
d AS (SELECT DISTINCT dbname, split_part(name, '.', -1) AS tn FROM table_details),
per AS (
  SELECT catalogName, count(*) AS tables,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.dbname = t.namespace AND d.tn = t.tableName)) AS described
  FROM t GROUP BY catalogName
)
SELECT c.catalogName, count(DISTINCT c.databaseName) AS databases,
       coalesce(any_value(per.tables), 0) AS tables, coalesce(any_value(per.described), 0) AS described
FROM catalog_databases c LEFT JOIN per USING (catalogName) GROUP BY c.catalogName"""

STALE_BOOKKEEPING_ROWS_SQL = """SELECT DISTINCT database, tableName FROM stored_tables s
WHERE NOT EXISTS (SELECT 1 FROM catalog_tables c
                  WHERE NOT c.isTemporary AND c.namespace = s.database AND c.tableName = s.tableName)"""

TABLE_STATS_CHANGE_SQL = """WITH cur AS (
  SELECT dbname, split_part(name, '.', -1) AS table_name, sizeInBytes, numFiles FROM (SELECT DISTINCT * FROM table_details)
),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dbname, table_name ORDER BY sizeInBytes DESC NULLS LAST) r FROM cur) WHERE r = 1),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dbname, table_name ORDER BY sizeInBytes DESC NULLS LAST) r
                     FROM stored_table_stats WHERE table_name IS NOT NULL) WHERE r = 1)
SELECT coalesce(o.dbname, c.dbname) AS dbname, coalesce(o.table_name, c.table_name) AS table_name,
       CASE WHEN o.dbname IS NULL THEN 'new' WHEN c.dbname IS NULL THEN 'dropped'
            WHEN o.sizeInBytes IS DISTINCT FROM c.sizeInBytes OR o.numFiles IS DISTINCT FROM c.numFiles THEN 'changed'
            ELSE 'same' END AS status,
       o.sizeInBytes AS old_bytes, c.sizeInBytes AS new_bytes, c.sizeInBytes - o.sizeInBytes AS delta_bytes
FROM o FULL OUTER JOIN c ON o.dbname = c.dbname AND o.table_name = c.table_name"""

TABLE_LOCATIONS_SQL = """SELECT DISTINCT regexp_replace(location, '/$', '') AS tablePath
FROM table_details WHERE location IS NOT NULL"""

DATABASE_DETAILS_SQL = """SELECT dbname, split_part(name, '.', -1) AS table_name, format,
       regexp_replace(location, '/$', '') AS location, numFiles, sizeInBytes, partitionColumns
FROM (SELECT DISTINCT * FROM table_details)"""

TABLE_DETAIL_SQL = f"""SELECT DISTINCT * FROM table_details
WHERE dbname = '{TABLE_DATABASE}' AND split_part(name, '.', -1) = '{TABLE}'"""

PROFILED_TABLE_COUNT_SQL = """SELECT count(*) AS table_count FROM (SELECT DISTINCT * FROM table_details)"""

SMALL_FILE_TABLES_SQL = f"""SELECT dbname, split_part(name, '.', -1) AS table_name, location, numFiles,
       {half_up('sizeInBytes', '1048576 * numFiles', 100)} AS avgFileSizeInMB
FROM (SELECT DISTINCT * FROM table_details)
WHERE numFiles >= 2 AND sizeInBytes IS NOT NULL AND sizeInBytes < numFiles * {SMALL_FILE_MB * 1048576}"""

RETENTION_SETTINGS_SQL = f"""SELECT DISTINCT location, e.key AS property, e.value AS value
FROM (SELECT location, unnest(map_entries(properties)) AS e FROM table_details)
WHERE e.key IN {RETENTION_PROPERTIES!r}"""

TOP_TABLES_SQL = """SELECT dbname, table_name, sizeInGB, partitionFlag FROM stored_table_stats
ORDER BY sizeInGB DESC NULLS LAST, dbname ASC NULLS LAST, table_name ASC NULLS LAST, location ASC NULLS LAST
LIMIT 10"""

TABLES_PER_DATABASE_SQL = """SELECT database, count(*) AS table_count FROM stored_tables
GROUP BY database ORDER BY table_count DESC, database"""

_FILES_TRIMMED = """files AS (
  SELECT DISTINCT ON (tp, path) regexp_replace(tablePath, '/$', '') AS tp, path, size
  FROM fs_listing WHERE size > 0 OR NOT ends_with(name, '/')
)"""

DATABASE_STORAGE_SUMMARY_SQL = f"""WITH {_FILES_TRIMMED},
t AS (SELECT *, regexp_replace(location, '/$', '') AS loc FROM (SELECT DISTINCT * FROM table_details)),
per_root AS (SELECT tp, sum(size) AS bytes, count(*) AS n FROM files GROUP BY tp)
SELECT dbname, count(*) AS tables, coalesce(sum(sizeInBytes), 0)::BIGINT AS current_bytes,
       coalesce(sum(per_root.bytes), 0)::BIGINT AS storage_bytes, coalesce(sum(per_root.n), 0)::BIGINT AS storage_files
FROM t LEFT JOIN per_root ON per_root.tp = t.loc GROUP BY dbname"""

UNTRACKED_LOCATIONS_SQL = """WITH roots AS (SELECT DISTINCT regexp_replace(tablePath, '/$', '') AS tp FROM fs_listing),
described AS (SELECT DISTINCT regexp_replace(location, '/$', '') AS loc FROM table_details WHERE location IS NOT NULL),
files AS (
  SELECT DISTINCT ON (tp, path) regexp_replace(tablePath, '/$', '') AS tp, path, size
  FROM fs_listing WHERE size > 0 OR NOT ends_with(name, '/')
)
SELECT r.tp AS tablePath, count(f.path) AS files, coalesce(sum(f.size), 0)::BIGINT AS bytes
FROM roots r LEFT JOIN files f ON f.tp = r.tp
WHERE r.tp NOT IN (SELECT loc FROM described)
GROUP BY r.tp"""

PROFILE_ERRORS_SQL = """SELECT DISTINCT namespace || '.' || tableName AS object, 'describe' AS stage,
       'listed in the catalog but no table description was gathered' AS message
FROM catalog_tables c
WHERE NOT isTemporary AND namespace <> ''
  AND NOT EXISTS (SELECT 1 FROM table_details d WHERE d.dbname = c.namespace AND split_part(d.name, '.', -1) = c.tableName)
UNION
SELECT DISTINCT regexp_replace(location, '/$', ''), 'list',
       'the table root could not be listed or holds no entries'
FROM table_details
WHERE location IS NOT NULL
  AND regexp_replace(location, '/$', '') NOT IN (SELECT regexp_replace(tablePath, '/$', '') FROM fs_listing)"""

PARTITION_COLUMNS_MISMATCH_SQL = """WITH t AS (
  SELECT DISTINCT regexp_replace(location, '/$', '') AS loc, partitionColumns FROM table_details WHERE location IS NOT NULL
),
f AS (
  SELECT regexp_replace(tablePath, '/$', '') AS loc, path FROM fs_listing WHERE size > 0 OR NOT ends_with(name, '/')
),
k AS (
  SELECT loc, CASE WHEN starts_with(path, loc || '/') AND contains(substr(path, length(loc) + 2), '/')
                        AND contains(split_part(substr(path, length(loc) + 2), '/', 1), '=')
                   THEN split_part(split_part(substr(path, length(loc) + 2), '/', 1), '=', 1) END AS key
  FROM f
),
found AS (SELECT loc, list_sort(coalesce(list(DISTINCT key) FILTER (WHERE key IS NOT NULL), [])) AS found_keys FROM k GROUP BY loc)
SELECT t.loc AS location, t.partitionColumns[1] AS declared_first, found.found_keys
FROM t JOIN found USING (loc)
WHERE found.found_keys <> CASE WHEN t.partitionColumns[1] IS NULL THEN []::VARCHAR[] ELSE [t.partitionColumns[1]] END"""

FILE_INVENTORY_SQL = """WITH roots AS (SELECT DISTINCT regexp_replace(location, '/$', '') AS root FROM table_details WHERE location IS NOT NULL),
files AS (
  SELECT DISTINCT ON (path) path, name, size, modificationTime
  FROM fs_listing WHERE size > 0 OR NOT ends_with(name, '/')
)
SELECT r.root AS tablePath, f.path, f.name, f.size, f.modificationTime
FROM files f JOIN roots r ON starts_with(f.path, r.root || '/')"""


# --------------------------------------------------------------------- jobs


def _ex(spark: SparkSession, folder: str) -> LakeExport:
    return LakeExport(spark, folder)


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One statistics row per distinct description."""
    return S.table_stats(S.distinct_details(_ex(spark, folder).details))


def list_databases(spark: SparkSession, folder: str, catalog: str = CATALOG) -> DataFrame:
    """Databases of one catalog, tagged with the catalog name."""
    return C.databases_of(_ex(spark, folder).databases, catalog)


def list_tables(
    spark: SparkSession, folder: str, database: str = DATABASE, catalog: str = DATABASE_CATALOG
) -> DataFrame:
    """Persistent tables and views of one database, session views dropped."""
    return C.tables_of(_ex(spark, folder).catalog_tables, database, catalog)


def catalog_tables_all(spark: SparkSession, folder: str) -> DataFrame:
    """Persistent tables of every database of every catalog, catalog kept."""
    return C.all_catalog_tables(_ex(spark, folder).catalog_tables)


def namesake_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Database and table names listed under more than one catalog."""
    return C.namesake_collisions(_ex(spark, folder).catalog_tables)


def catalog_storage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog: databases, persistent tables listed, and how many of them are described."""
    ex = _ex(spark, folder)
    return C.catalog_storage_summary(ex.databases, ex.catalog_tables, ex.details)


def stale_bookkeeping_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored table rows that no catalog lists any more."""
    ex = _ex(spark, folder)
    return C.stale_bookkeeping_rows(ex.stored_tables, ex.catalog_tables)


def table_stats_change(spark: SparkSession, folder: str) -> DataFrame:
    """New, dropped, changed and unchanged tables between the stored and current statistics."""
    ex = _ex(spark, folder)
    return C.table_stats_change(ex.stored_table_stats, ex.details)


def table_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct table roots to list, in one spelling."""
    return C.table_locations(_ex(spark, folder).details)


def database_details(spark: SparkSession, folder: str) -> DataFrame:
    """One detail row per described table of every database, roots in one spelling."""
    return C.database_details(_ex(spark, folder).details)


def table_detail(
    spark: SparkSession, folder: str, database: str = TABLE_DATABASE, table: str = TABLE
) -> DataFrame:
    """The description of one named table, all columns as stored."""
    details = _ex(spark, folder).details
    return S.distinct_details(
        details.where((F.col("dbname") == database) & (S.short_name() == table))
    )


def profiled_table_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct table descriptions gathered."""
    return S.distinct_details(_ex(spark, folder).details).agg(F.count(F.lit(1)).alias("table_count"))


def small_file_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose current files average under 16 MB: compaction candidates."""
    return S.small_file_tables(S.distinct_details(_ex(spark, folder).details), SMALL_FILE_MB)


def retention_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Retention-related properties each described table sets."""
    return C.retention_settings(_ex(spark, folder).details, RETENTION_PROPERTIES)


def top_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest tables recorded in the stored table statistics."""
    return S.top_tables(_ex(spark, folder).stored_table_stats, 10)


def tables_per_database(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tables per database, most tables first."""
    return S.tables_per_database(_ex(spark, folder).stored_tables)


def database_storage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per database: described tables, their current bytes and all bytes on storage."""
    ex = _ex(spark, folder)
    per_root = (
        I.listed_files(ex.listing.withColumn("tablePath", P.trim_slash("tablePath")))
        .groupBy("tablePath")
        .agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_files"))
    )
    tables = S.distinct_details(ex.details).withColumn("tablePath", P.trim_slash("location"))
    joined = tables.join(per_root, "tablePath", "left")
    return joined.groupBy("dbname").agg(
        F.count(F.lit(1)).alias("tables"),
        F.coalesce(F.sum("sizeInBytes"), F.lit(0)).cast("long").alias("current_bytes"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("storage_bytes"),
        F.coalesce(F.sum("_files"), F.lit(0)).cast("long").alias("storage_files"),
    )


def untracked_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Listed table roots that no description names, with their files and bytes."""
    ex = _ex(spark, folder)
    return R.untracked_locations(ex.listing, ex.details)


def profile_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Listed tables without a description, and described roots that list nothing."""
    ex = _ex(spark, folder)
    return R.describe_errors(ex.catalog_tables, ex.details).unionByName(
        R.listing_errors(ex.details, ex.listing)
    )


def partition_columns_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose first declared partition column differs from the directories on storage."""
    ex = _ex(spark, folder)
    return R.partition_columns_mismatch(ex.details, ex.listing)


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Attach every listed file to each described root that contains it.

    The listing's own root column is not trusted; containment is decided by
    path prefix, so files listed under a parent or a mis-spelt root still
    find their table.
    """
    ex = _ex(spark, folder)
    files = ex.listing.where(P.is_file()).dropDuplicates(["path", "name"]).select(
        "path", "name", "size", "modificationTime"
    )
    roots = C.table_locations(ex.details).select(F.col("tablePath").alias("root"))
    attached = I.attach_to_roots(files, roots)
    return attached.select(F.col("root").alias("tablePath"), "path", "name", "size", "modificationTime")

