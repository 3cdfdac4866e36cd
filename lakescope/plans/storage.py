"""Storage reports over an exported file listing.

Each job takes a session and the folder of a metadata export (see
``lakescope.sources.exports``) and returns a lazy DataFrame. The ``*_SQL``
constants state the same result as plain SQL over the export's relations,
registered as views under their names; the test suite runs them in DuckDB
to check the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakescope.functions import paths as P
from lakescope.operators import inventory as I
from lakescope.operators import stats as S
from lakescope.plans.statements import half_up
from lakescope.sources.exports import LakeExport

# Moment taken as "now" unless a report is given another, and the idle
# threshold of the stale table report.
LISTING_MOMENT_MS = 1_795_996_800_000  # 2026-12-01T00:00:00Z
STALE_AFTER_DAYS = 180


def files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the export's listing, one row per (tablePath, path)."""
    return I.listed_files(LakeExport(spark, folder).listing)


def file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """File rows of the listing, repeats kept. Reports made only of distinct
    counts and maxima give the same result on them and skip the
    de-duplication shuffle."""
    return LakeExport(spark, folder).listing.where(P.is_file())


# --------------------------------------------------------------------- SQL

# Files of the listing, one row per (tablePath, path).
FILES_CTE = """files AS (
  SELECT DISTINCT ON (tablePath, path) *
  FROM fs_listing
  WHERE size > 0 OR NOT ends_with(name, '/')
)"""

# First-level segment below the root, per file.
SUBPATH_CTE = FILES_CTE + """,
stats AS (
  SELECT tablePath, path, size, name, modificationTime,
         CASE WHEN starts_with(path, tablePath || '/')
              THEN split_part(substr(path, length(tablePath) + 2), '/', 1) END AS subPath
  FROM files
),
parts AS (
  SELECT * FROM stats
  WHERE NOT (coalesce(ends_with(subPath, 'parquet'), false) OR coalesce(subPath = '_delta_log', false))
)"""


FILE_STATS_SQL = f"""WITH {FILES_CTE},
s AS (
  SELECT tablePath, path, size,
         CASE WHEN starts_with(path, tablePath || '/')
              THEN split_part(substr(path, length(tablePath) + 2), '/', 1) END AS subPath
  FROM files
)
SELECT tablePath, path, size, subPath,
       CASE WHEN ends_with(subPath, 'parquet') OR subPath = '_delta_log' THEN 0 ELSE 1 END::INTEGER AS partitionDir,
       CASE WHEN subPath = '_delta_log' THEN 1 ELSE 0 END::INTEGER AS deltaLogDir
FROM s"""

FILE_STATS_STRICT_SQL = f"""WITH {FILES_CTE},
s AS (
  SELECT tablePath, path, size,
         CASE WHEN starts_with(path, tablePath || '/')
              THEN substr(path, length(tablePath) + 2) END AS rest
  FROM files
)
SELECT tablePath, path, size, split_part(rest, '/', 1) AS subPath,
       CASE WHEN contains(rest, '/') AND contains(split_part(rest, '/', 1), '=')
                 AND split_part(rest, '/', 1) <> '_delta_log' THEN 1 ELSE 0 END::INTEGER AS partitionDir,
       CASE WHEN split_part(rest, '/', 1) = '_delta_log' THEN 1 ELSE 0 END::INTEGER AS deltaLogDir
FROM s"""

PARTITION_FILES_SQL = f"""WITH {SUBPATH_CTE}
SELECT tablePath, path, size, subPath FROM parts"""

PARTITION_SKEW_SQL = f"""WITH {SUBPATH_CTE},
g AS (SELECT tablePath, subPath, sum(size) AS b, count(*) AS n FROM parts GROUP BY ALL)
SELECT tablePath, subPath,
       {half_up('b', '1048576', 100)} AS partitionInMB,
       n AS filesPerPartition,
       {half_up('b', '1048576 * n', 1000)} AS avgFileSizeInMB
FROM g"""

PARTITION_COUNT_SQL = f"""WITH {SUBPATH_CTE}
SELECT count(DISTINCT subPath) AS partitions_count FROM parts"""

PARTITION_COUNT_BY_TABLE_SQL = f"""WITH {SUBPATH_CTE}
SELECT tablePath, count(DISTINCT subPath) AS partitions_count FROM parts GROUP BY tablePath"""

STORAGE_TOTALS_SQL = f"""WITH {FILES_CTE}
SELECT tablePath, {half_up('sum(size)', '1073741824', 1000)} AS sizeInGB, count(*) AS numFiles
FROM files GROUP BY tablePath"""

FILES_PER_TABLE_SQL = f"""WITH {FILES_CTE}
SELECT tablePath, count(*) AS file_count FROM files GROUP BY tablePath"""

FILES_BY_SIZE_SQL = f"""WITH {FILES_CTE}
SELECT tablePath, path, size FROM files ORDER BY size DESC, path, tablePath"""

LARGEST_PARTITION_SQL = f"""WITH {SUBPATH_CTE},
g AS (SELECT tablePath, subPath, sum(size)::BIGINT AS bytes, count(*) AS files FROM parts GROUP BY ALL)
SELECT tablePath, subPath, bytes, files FROM (
  SELECT *, row_number() OVER (PARTITION BY tablePath ORDER BY bytes DESC, subPath) AS r FROM g
) WHERE r = 1"""

PARTITION_SKEW_RATIO_SQL = f"""WITH {SUBPATH_CTE},
g AS (SELECT tablePath, subPath, sum(size) AS bytes FROM parts GROUP BY ALL)
SELECT tablePath, count(*) AS partitions, max(bytes)::BIGINT AS max_bytes,
       sum(bytes)::DOUBLE / count(*) AS mean_bytes,
       CASE WHEN sum(bytes) <> 0 THEN max(bytes)::DOUBLE / (sum(bytes)::DOUBLE / count(*)) END AS skew_ratio
FROM g GROUP BY tablePath"""

TOP_FILES_PER_TABLE_SQL = f"""WITH {FILES_CTE}
SELECT tablePath, r::INTEGER AS rank, path, size FROM (
  SELECT *, row_number() OVER (PARTITION BY tablePath ORDER BY size DESC, path) AS r FROM files
) WHERE r <= 3"""

STORAGE_BY_MONTH_SQL = f"""WITH {FILES_CTE}
SELECT tablePath, strftime(make_timestamp(modificationTime * 1000), '%Y-%m') AS month,
       count(*) AS files, sum(size)::BIGINT AS bytes
FROM files GROUP BY ALL"""

STALE_TABLES_SQL = f"""WITH {FILES_CTE},
t AS (SELECT tablePath, max(modificationTime) AS last_modified FROM files GROUP BY tablePath)
SELECT tablePath, last_modified, (({LISTING_MOMENT_MS} - last_modified) // 86400000)::BIGINT AS idle_days
FROM t
WHERE last_modified IS NOT NULL AND {LISTING_MOMENT_MS} - last_modified > {STALE_AFTER_DAYS * 86_400_000}"""

FILE_SIZE_HISTOGRAM_SQL = f"""WITH {FILES_CTE},
b AS (
  SELECT tablePath, size,
         CASE WHEN size > 0 THEN (SELECT max(k) FROM range(0, 63) t(k) WHERE (CAST(1 AS BIGINT) << k) <= size) ELSE -1 END AS bucket
  FROM files
)
SELECT tablePath, bucket::INTEGER AS bucket, count(*) AS files, sum(size)::BIGINT AS bytes FROM b GROUP BY ALL"""

HIDDEN_AND_MARKER_FILES_SQL = f"""WITH {FILES_CTE},
k AS (
  SELECT tablePath, size,
         CASE WHEN starts_with(name, '.') THEN 'hidden' WHEN starts_with(name, '_') THEN 'marker' END AS kind
  FROM files WHERE NOT starts_with(path, tablePath || '/_delta_log/')
)
SELECT tablePath, kind, count(*) AS files, sum(size)::BIGINT AS bytes,
       count(*) FILTER (WHERE size = 0) AS zero_byte
FROM k WHERE kind IS NOT NULL GROUP BY ALL"""

LOG_SIZE_PER_TABLE_SQL = f"""WITH {FILES_CTE}
SELECT tablePath,
       CASE WHEN ends_with(name, '.json') THEN 'commit'
            WHEN contains(name, '.checkpoint.') THEN 'checkpoint' ELSE 'other' END AS kind,
       count(*) AS files, sum(size)::BIGINT AS bytes
FROM files WHERE starts_with(path, tablePath || '/_delta_log/') GROUP BY ALL"""

CHECKPOINT_COVERAGE_SQL = f"""WITH {FILES_CTE},
l AS (
  SELECT tablePath, regexp_extract(path, '[^/]*$') AS f FROM files
  WHERE starts_with(path, tablePath || '/_delta_log/')
),
v AS (
  SELECT tablePath,
         max(CASE WHEN regexp_full_match(f, '\\d{{20}}\\.json') THEN substr(f, 1, 20)::BIGINT END) AS last_commit,
         max(CASE WHEN regexp_full_match(f, '\\d{{20}}\\.checkpoint\\.parquet') THEN substr(f, 1, 20)::BIGINT END) AS last_checkpoint
  FROM l GROUP BY tablePath
)
SELECT tablePath, last_commit, last_checkpoint,
       coalesce(last_commit - last_checkpoint, last_commit + 1) AS to_replay
FROM v WHERE last_commit IS NOT NULL"""

DIRECTORY_SIZES_SQL = f"""WITH {FILES_CTE},
r AS (
  SELECT tablePath, size, string_split(substr(path, length(tablePath) + 2), '/') AS parts
  FROM files WHERE starts_with(path, tablePath || '/')
),
d AS (
  SELECT tablePath, size, array_to_string(parts[1:k], '/') AS dir, k AS depth
  FROM r, range(0, len(parts)) t(k)
)
SELECT tablePath, dir, depth::INTEGER AS depth, count(*) AS files, sum(size)::BIGINT AS bytes FROM d GROUP BY ALL"""

PARTITION_VALUES_PER_TABLE_SQL = f"""WITH {FILES_CTE},
r AS (
  SELECT tablePath, path, string_split(substr(path, length(tablePath) + 2), '/') AS parts
  FROM files WHERE starts_with(path, tablePath || '/')
),
s AS (
  SELECT tablePath, path, unnest(parts[1:len(parts) - 1]) AS seg FROM r
)
SELECT tablePath, split_part(seg, '=', 1) AS "column",
       count(DISTINCT substr(seg, strpos(seg, '=') + 1)) AS distinct_values,
       count(DISTINCT path) AS files
FROM s WHERE contains(seg, '=') GROUP BY ALL"""

PATH_ANOMALIES_SQL = f"""WITH {FILES_CTE},
r AS (SELECT tablePath, path, substr(path, length(tablePath) + 2) AS rest FROM files
      WHERE starts_with(path, tablePath || '/'))
SELECT tablePath, path, 'space' AS kind FROM r WHERE contains(rest, ' ')
UNION ALL SELECT tablePath, path, 'plus' FROM r WHERE contains(rest, '+')
UNION ALL SELECT tablePath, path, 'percent' FROM r WHERE contains(rest, '%')
UNION ALL SELECT tablePath, path, 'colon' FROM r WHERE contains(rest, ':')
UNION ALL SELECT tablePath, path, 'default_partition' FROM r
  WHERE contains(rest || '/', '=__HIVE_DEFAULT_PARTITION__/')"""

DUPLICATE_LISTINGS_SQL = """SELECT tablePath, path, count(*) AS times,
       count(DISTINCT (name, size, modificationTime)) > 1 AS differing
FROM fs_listing GROUP BY tablePath, path HAVING count(*) > 1"""


# --------------------------------------------------------------------- jobs


def file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed file with its first-level directory and partition/log flags."""
    return I.file_stats(files(spark, folder))


def file_stats_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As file_stats, counting only files inside first-level key=value directories."""
    return I.file_stats(files(spark, folder), strict=True)


def partition_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files in a partition directory, log files excluded."""
    return I.files_in_partitions(files(spark, folder))


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Size, files and mean file size of every first-level partition, largest first."""
    return S.partition_skew(files(spark, folder))


def partition_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct first-level partition names over the whole inventory."""
    return S.partition_count(file_rows(spark, folder))


def partition_count_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct first-level partition directories per table."""
    return S.partition_count(file_rows(spark, folder), by_table=True)


def storage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Gigabytes and file count on storage per table root, log files included."""
    return S.storage_totals(files(spark, folder))


def files_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct listed files per table root."""
    return S.files_per_table(files(spark, folder))


def files_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed file of every table, log files included, largest first."""
    return S.files_by_size(files(spark, folder))


def largest_partition_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """The first-level partition of each table holding the most bytes."""
    return S.largest_partition(files(spark, folder))


def partition_skew_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Largest first-level partition's bytes over the mean partition's bytes, per table."""
    return S.partition_skew_ratio(files(spark, folder))


def top_files_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest files of each table, ranked."""
    return S.top_files_per_table(files(spark, folder), k=3)


def storage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per table and UTC month of last modification."""
    return S.storage_by_month(files(spark, folder))


def stale_tables(spark: SparkSession, folder: str, as_of_ms: int = LISTING_MOMENT_MS) -> DataFrame:
    """Table roots whose newest file is older than the idle threshold at the time the listing was taken."""
    return S.stale_tables(file_rows(spark, folder), as_of_ms, STALE_AFTER_DAYS)


def file_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per table in power-of-two size buckets."""
    return S.file_size_histogram(files(spark, folder))


def hidden_and_marker_files(spark: SparkSession, folder: str) -> DataFrame:
    """Hidden and marker files per table outside the commit log."""
    return S.hidden_and_marker_files(files(spark, folder))


def log_size_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each table's commit log directory: commits, checkpoints and other files."""
    return S.log_size_per_table(files(spark, folder))


def checkpoint_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Newest commit and checkpoint version on storage per table, and commits to replay."""
    return S.checkpoint_coverage(file_rows(spark, folder))


def directory_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes below every directory of every table tree, root included."""
    return S.directory_sizes(files(spark, folder))


def partition_values_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each key=value directory key per table, at any depth."""
    return S.partition_values_per_table(files(spark, folder))


def path_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose path below the root holds a space, '+', '%', ':' or a default partition."""
    return S.path_anomalies(files(spark, folder))


def duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Entries listed more than once, directories included, and whether the copies differ.

    Copies are compared by a 64-bit hash of their other columns (NULLs hash
    alike), so the grouping keeps fixed-width hash aggregation buffers.
    """
    listing = LakeExport(spark, folder).listing
    fingerprint = F.xxhash64("name", "size", "modificationTime")
    return (
        listing.groupBy("tablePath", "path")
        .agg(F.count(F.lit(1)).alias("times"), F.min(fingerprint).alias("_lo"), F.max(fingerprint).alias("_hi"))
        .where(F.col("times") > 1)
        .select("tablePath", "path", "times", (F.col("_lo") != F.col("_hi")).alias("differing"))
    )


# --------------------------------------------------------------------- more reports


def partition_count_strict_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions per table by the strict rule: only first-level key=value directories."""
    return S.partition_count(file_rows(spark, folder), by_table=True, strict=True)


PARTITION_COUNT_STRICT_BY_TABLE_SQL = f"""WITH {FILES_CTE},
r AS (SELECT tablePath, substr(path, length(tablePath) + 2) AS rest FROM files
      WHERE starts_with(path, tablePath || '/'))
SELECT tablePath, count(DISTINCT split_part(rest, '/', 1)) AS partitions_count FROM r
WHERE contains(rest, '/') AND contains(split_part(rest, '/', 1), '=') AND split_part(rest, '/', 1) <> '_delta_log'
GROUP BY tablePath"""


def stale_partitions(spark: SparkSession, folder: str, as_of_ms: int = LISTING_MOMENT_MS) -> DataFrame:
    """First-level partitions whose newest file is older than the idle threshold:
    candidates to archive or drop, with their files and bytes."""
    sub = P.sub_path("path", "tablePath")
    parts = I.partition_files(
        files(spark, folder).select(
            "tablePath",
            "size",
            "modificationTime",
            sub.alias("subPath"),
            P.partition_dir(sub).alias("partitionDir"),
            P.delta_log_dir(sub).alias("deltaLogDir"),
        )
    )
    per_part = parts.groupBy("tablePath", "subPath").agg(
        F.max("modificationTime").alias("last_modified"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
    )
    age = F.lit(as_of_ms) - F.col("last_modified")
    return per_part.where(
        F.col("last_modified").isNotNull() & (age > F.lit(STALE_AFTER_DAYS * S.DAY_MS))
    ).select(
        "tablePath",
        "subPath",
        "last_modified",
        F.floor(age / F.lit(S.DAY_MS)).cast("long").alias("idle_days"),
        "files",
        "bytes",
    )


STALE_PARTITIONS_SQL = f"""WITH {SUBPATH_CTE},
g AS (SELECT tablePath, subPath, max(modificationTime) AS last_modified, count(*) AS files,
             sum(size)::BIGINT AS bytes FROM parts GROUP BY ALL)
SELECT tablePath, subPath, last_modified,
       (({LISTING_MOMENT_MS} - last_modified) // 86400000)::BIGINT AS idle_days, files, bytes
FROM g
WHERE last_modified IS NOT NULL AND {LISTING_MOMENT_MS} - last_modified > {STALE_AFTER_DAYS * 86_400_000}"""
