"""Jobs for keeping tables in shape: row counts, compaction plans, readable versions and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakescope.functions import numeric as N
from lakescope.functions import paths as P
from lakescope.operators import columns
from lakescope.operators import deltalog as L
from lakescope.operators import versions
from lakescope.operators.inventory import attach_to_roots
from lakescope.operators.reconcile import log_roots
from lakescope.operators.stats import short_name
from lakescope.plans.logs import LOG_CTE
from lakescope.plans.statements import half_up
from lakescope.sources.exports import LakeExport

#: Files below this size are worth rewriting, into batches of at most BATCH_BYTES.
SMALL_BYTES = 16 * N.MB
BATCH_BYTES = 128 * N.MB


def row_counts(details: DataFrame, log: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rows of every described table, summed over the blocks of its current files.

    A log-structured table's current files come from its log; without a log
    its count is NULL. Every file under another table's root is current.
    """
    tables = details.select("dbname", short_name().alias("table_name"), "format", P.trim_slash("location").alias("location"))
    tables = tables.where("location IS NOT NULL").distinct()
    files = blocks.dropDuplicates(["path", "block_start", "num_rows"]).groupBy("path").agg(F.sum("num_rows").alias("rows"))
    live = L.live_files(log).select(F.col("tablePath").alias("location"), "path").join(files, "path")
    logged = live.groupBy("location").agg(F.sum("rows").alias("logged"))
    logged = log_roots(log).withColumnRenamed("tablePath", "location").join(logged, "location", "left")
    logged = logged.select("location", F.coalesce("logged", F.lit(0)).alias("logged"))
    roots = tables.where("format <> 'delta'").select(F.col("location").alias("root")).distinct()
    listed = attach_to_roots(files, roots).groupBy(F.col("root").alias("location")).agg(F.sum("rows").alias("listed"))
    count = F.when(F.col("format") == "delta", F.col("logged")).otherwise(F.coalesce("listed", F.lit(0)))
    return (
        tables.join(logged, "location", "left")
        .join(listed, "location", "left")
        .select("dbname", "table_name", "format", "location", count.alias("row_count"))
        .withColumn("RowCountInMM", N.millions("row_count"))
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every described table, exact and in millions, from its current files only."""
    ex = LakeExport(spark, folder)
    return row_counts(ex.details, ex.log_actions, ex.file_blocks)


TABLE_ROW_COUNTS_SQL = f"""WITH {LOG_CTE},
f AS (SELECT path, sum(num_rows) AS n FROM (SELECT DISTINCT path, block_start, num_rows FROM file_blocks) GROUP BY path),
t AS (
  SELECT DISTINCT dbname, split_part(name, '.', -1) AS table_name, format, regexp_replace(location, '/$', '') AS location
  FROM table_details WHERE location IS NOT NULL
),
c AS (
  SELECT t.*, CASE
    WHEN format <> 'delta' THEN coalesce((SELECT sum(n) FROM f WHERE starts_with(f.path, t.location || '/')), 0)
    WHEN location IN (SELECT root FROM b) THEN
      coalesce((SELECT sum(n) FROM f JOIN live ON f.path = live.path WHERE live.tablePath = t.location), 0)
  END::BIGINT AS row_count FROM t
)
SELECT *, {half_up('row_count', '1000000', 100)} AS RowCountInMM FROM c"""


def plan_batches(files: DataFrame, small: int = SMALL_BYTES, most: int = BATCH_BYTES) -> DataFrame:
    """Group small files of one directory into batches of at most ``most`` bytes.

    ``files`` has ``tablePath``, ``dir``, ``path`` and ``size``. A directory is split
    by a hash into groups of a little more than one batch's bytes, and a running
    sum cuts each group, so that no task sorts a whole large directory.
    Directories with a single small file are left out.
    """
    files = files.where(F.col("size") < small)
    per_dir = files.groupBy("tablePath", "dir").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
    groups = F.greatest(F.lit(1), F.floor(F.col("total") * 0.8 / most)).cast("long")
    files = files.join(per_dir.select("tablePath", "dir", groups.alias("groups")), ["tablePath", "dir"])
    files = files.withColumn("group", F.expr("pmod(xxhash64(path), groups)"))
    before = Window.partitionBy("tablePath", "dir", "group").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    number = F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / (most - small)).cast("long")
    return files.select("tablePath", "path", "dir", "size", (number * F.col("groups") + F.col("group")).alias("batch"))


def compaction_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Small current files of each log-structured table, in batches to rewrite together."""
    live = L.live_files(LakeExport(spark, folder).log_actions)
    below = P.rest_below("path", "tablePath")
    return plan_batches(live.select("tablePath", "path", "size", F.regexp_replace(below, "/?[^/]*$", "").alias("dir")))


def table_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and lost files of every version of each log-structured table."""
    ex = LakeExport(spark, folder)
    return versions.version_history(ex.log_actions, ex.listing)


TABLE_VERSION_HISTORY_SQL = f"""WITH {LOG_CTE},
v AS (SELECT root, version, max(commitInfo.timestamp) AS commit_ts FROM b WHERE version IS NOT NULL GROUP BY ALL),
a AS (
  SELECT root, root || '/' || rel AS path, version, max(is_add) AS live, max(size) FILTER (WHERE is_add = 1) AS size
  FROM actions GROUP BY ALL
),
s AS (
  SELECT v.root, v.version, a.path, arg_max({{'live': a.live, 'size': a.size}}, a.version) AS last
  FROM v JOIN a ON a.root = v.root AND a.version <= v.version GROUP BY ALL
),
t AS (
  SELECT s.root, s.version, count(*) AS files, sum(s.last.size) AS bytes, count(*) FILTER (WHERE l.path IS NULL) AS missing
  FROM s LEFT JOIN (SELECT DISTINCT path FROM fs_listing) l ON l.path = s.path
  WHERE s.last.live = 1 GROUP BY ALL
)
SELECT v.root AS tablePath, v.version, v.commit_ts, coalesce(t.files, 0) AS live_files,
       coalesce(t.bytes, 0)::BIGINT AS live_bytes, coalesce(t.missing, 0) AS missing_files
FROM v LEFT JOIN t ON t.root = v.root AND t.version = v.version"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records, nulls and value range of every column, from the commit logs alone."""
    return columns.column_profile(LakeExport(spark, folder).log_actions)


COLUMN_PROFILE_SQL = f"""WITH {LOG_CTE},
m AS (SELECT root, arg_max(metaData, version).schemaString AS text FROM b WHERE metaData IS NOT NULL GROUP BY root),
f AS (SELECT root, json_extract(text, '$.fields[*]') AS fields FROM m),
c AS (
  SELECT root, i::INTEGER AS position, json_extract_string(fields[i + 1], '$.name') AS name,
         coalesce(json_extract_string(fields[i + 1], '$.type.type'), json_extract_string(fields[i + 1], '$.type')) AS type
  FROM f, range(0, len(fields)) r(i)
),
newest AS (SELECT root, version, "add".stats AS stats, root || '/' || replace(replace(replace("add".path, '%20', ' '), '%3A', ':'), '%25', '%') AS path
           FROM b WHERE "add" IS NOT NULL),
s AS (SELECT DISTINCT n.root, n.path, n.stats FROM newest n JOIN live ON live.tablePath = n.root AND live.path = n.path AND live.version = n.version),
e AS (
  SELECT c.root, c.position, c.name, c.type, (s.stats ->> '$.numRecords')::BIGINT AS n,
         (s.stats -> '$.nullCount' ->> c.name)::BIGINT AS nulls,
         TRY_CAST(s.stats -> '$.minValues' ->> c.name AS BIGINT) AS low, TRY_CAST(s.stats -> '$.maxValues' ->> c.name AS BIGINT) AS high
  FROM c LEFT JOIN s ON s.root = c.root
)
SELECT root AS tablePath, position, name AS "column", type, count(nulls) AS files,
       coalesce(sum(n) FILTER (WHERE nulls IS NOT NULL), 0)::BIGINT AS records, coalesce(sum(nulls), 0)::BIGINT AS nulls,
       CASE WHEN type IN ('byte', 'short', 'integer', 'long') THEN min(low) END AS min_value,
       CASE WHEN type IN ('byte', 'short', 'integer', 'long') THEN max(high) END AS max_value
FROM e GROUP BY root, position, name, type"""
