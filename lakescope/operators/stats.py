"""Aggregates and rankings over table descriptions and file inventories.

Inputs are DataFrames with the columns of ``lakescope.schemas``; nothing here
reads or writes storage. Aggregations group by table root (plus a partition
or bucket), so Spark's partial aggregation combines a hot table's rows before
the shuffle. Per-table rankings rank within hash buckets first, so no single
task ever sorts all files of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakescope.functions import numeric as N
from lakescope.functions import paths as P
from lakescope.operators.inventory import files_in_partitions

DAY_MS = 86_400_000


# ---------------------------------------------------------------- descriptions


def distinct_details(details: DataFrame) -> DataFrame:
    """Drop exact repeats of description rows.

    Spark cannot compare map columns, so the properties map takes part in the
    comparison as its sorted list of entries.
    """
    key = "_properties_entries"
    cols = [c for c in details.columns if c != "properties"]
    with_key = details.withColumn(key, F.array_sort(F.map_entries("properties")))
    return with_key.dropDuplicates([*cols, key]).drop(key)


def short_name(name: str = "name") -> F.Column:
    """Last '.'-separated part of a table name: the table, also for catalog.db.table."""
    return F.substring_index(F.col(name), ".", -1)


def partition_text(cols: str = "partitionColumns") -> F.Column:
    """Partition columns as text: '[a, b]', or '[]' when there are none."""
    return F.concat(F.lit("["), F.array_join(F.col(cols), ", "), F.lit("]"))


def partition_flag(cols: str = "partitionColumns") -> F.Column:
    return F.when(F.size(F.col(cols)) > 0, F.lit(1)).otherwise(F.lit(0))


def table_stats(details: DataFrame) -> DataFrame:
    """One statistics row per description: short name, GB, mean file MB, partitioned flag."""
    return details.select(
        "dbname",
        "format",
        short_name().alias("table_name"),
        "location",
        "sizeInBytes",
        "numFiles",
        N.gigabytes("sizeInBytes").alias("sizeInGB"),
        N.mean_megabytes("sizeInBytes", "numFiles").alias("avgFileSizeInMB"),
        partition_text().alias("partitionColumns"),
        partition_flag().alias("partitionFlag"),
    )


def top_tables(stats: DataFrame, n: int = 10) -> DataFrame:
    """The n largest tables by their stored, rounded size. A top-k, so Spark
    keeps only n rows per task (TakeOrderedAndProject)."""
    return stats.orderBy(
        F.col("sizeInGB").desc_nulls_last(),
        F.col("dbname").asc_nulls_last(),
        F.col("table_name").asc_nulls_last(),
        F.col("location").asc_nulls_last(),
    ).limit(n).select("dbname", "table_name", "sizeInGB", "partitionFlag")


def small_file_tables(details: DataFrame, threshold_mb: int = 16) -> DataFrame:
    """Tables with two or more current files averaging under the threshold."""
    return details.where(
        (F.col("numFiles") >= 2)
        & F.col("sizeInBytes").isNotNull()
        & (F.col("sizeInBytes") < F.col("numFiles") * F.lit(threshold_mb * N.MB))
    ).select(
        "dbname",
        short_name().alias("table_name"),
        "location",
        "numFiles",
        N.mean_megabytes("sizeInBytes", "numFiles").alias("avgFileSizeInMB"),
    )


def row_count_millions(df: DataFrame) -> DataFrame:
    return df.agg(N.millions(F.count(F.lit(1))).alias("RowCountInMM"))


def tables_per_database(tables: DataFrame) -> DataFrame:
    return (
        tables.groupBy("database")
        .agg(F.count(F.lit(1)).alias("table_count"))
        .orderBy(F.col("table_count").desc(), F.col("database").asc())
    )


# ---------------------------------------------------------------- files


def storage_totals(files: DataFrame) -> DataFrame:
    """GB (3 decimals) and count of all files of each listed root, log included."""
    return files.groupBy("tablePath").agg(
        N.gigabytes(F.sum("size")).alias("sizeInGB"), F.count(F.lit(1)).alias("numFiles")
    )


def files_per_table(files: DataFrame) -> DataFrame:
    return files.groupBy("tablePath").agg(F.count(F.lit(1)).alias("file_count"))


def files_by_size(files: DataFrame) -> DataFrame:
    """Every file, largest first. A global sort: Spark range-partitions it."""
    return files.select("tablePath", "path", "size").orderBy(
        F.col("size").desc(), F.col("path").asc(), F.col("tablePath").asc()
    )


def _partition_sums(files: DataFrame, strict: bool = False) -> DataFrame:
    return files_in_partitions(files, strict).groupBy("tablePath", "subPath").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("files")
    )


def partition_skew(files: DataFrame, strict: bool = False) -> DataFrame:
    """Size, file count and mean file size of each first-level partition, largest first."""
    return (
        _partition_sums(files, strict)
        .select(
            "tablePath",
            "subPath",
            N.megabytes("bytes", 2).alias("partitionInMB"),
            F.col("files").alias("filesPerPartition"),
            N.mean_megabytes("bytes", "files", 3).alias("avgFileSizeInMB"),
        )
        .orderBy(F.col("partitionInMB").desc(), "tablePath", "subPath")
    )


def partition_count(files: DataFrame, by_table: bool = False, strict: bool = False) -> DataFrame:
    """Distinct first-level partition names, over all tables or per table."""
    parts = files_in_partitions(files, strict)
    if by_table:
        return parts.groupBy("tablePath").agg(F.count_distinct("subPath").alias("partitions_count"))
    return parts.agg(F.count_distinct("subPath").alias("partitions_count"))


def largest_partition(files: DataFrame) -> DataFrame:
    """The first-level partition of each table holding the most bytes, ties to the
    smallest name. An aggregate (min_by), not a window, so no group is sorted."""
    best = F.min_by(
        F.struct("subPath", "bytes", "files"), F.struct((-F.col("bytes")).alias("b"), F.col("subPath"))
    )
    return (
        _partition_sums(files)
        .groupBy("tablePath")
        .agg(best.alias("top"))
        .select("tablePath", "top.subPath", "top.bytes", "top.files")
    )


def partition_skew_ratio(files: DataFrame) -> DataFrame:
    """Largest partition's bytes over the mean partition's bytes, per table."""
    per_table = _partition_sums(files).groupBy("tablePath").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.max("bytes").alias("max_bytes"),
        F.sum("bytes").alias("_total"),
    )
    mean = F.col("_total").cast("double") / F.col("partitions")
    return per_table.select(
        "tablePath",
        "partitions",
        "max_bytes",
        mean.alias("mean_bytes"),
        F.when(mean != 0, F.col("max_bytes") / mean).alias("skew_ratio"),
    )


def vacuum_opportunities(stats: DataFrame, totals: DataFrame) -> DataFrame:
    """Current size and file count of each table beside everything under its root.

    ``totals`` is ``storage_totals`` (one row per root), so the join is one
    row per table on both sides.
    """
    t = totals.select(
        F.col("tablePath"), F.col("sizeInGB").alias("totalFileSize"), F.col("numFiles").alias("totalFileCount")
    )
    s = stats.withColumn("tablePath", P.trim_slash("location"))
    return s.join(t, "tablePath", "inner").select(
        "dbname",
        "table_name",
        "format",
        "location",
        F.col("sizeInGB").alias("tableSize"),
        F.col("numFiles").alias("tableFileCount"),
        "totalFileSize",
        "totalFileCount",
    )


def top_files_per_table(files: DataFrame, k: int = 3, buckets: int = 1024) -> DataFrame:
    """The k largest files of each table, ties by path.

    Ranked in two steps: first within (table, hash bucket of path), keeping k
    per bucket, then across the at most k * buckets survivors of each table.
    The exact top k of a table is always among the survivors.
    """
    order = [F.col("size").desc(), F.col("path").asc()]
    local = Window.partitionBy("tablePath", "_bucket").orderBy(*order)
    survivors = (
        files.select("tablePath", "path", "size")
        .withColumn("_bucket", F.pmod(F.xxhash64("path"), F.lit(buckets)))
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
    )
    final = Window.partitionBy("tablePath").orderBy(*order)
    return (
        survivors.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("tablePath", F.col("rank").cast("int").alias("rank"), "path", "size")
    )


def storage_by_month(files: DataFrame) -> DataFrame:
    """Files and bytes per table and UTC calendar month of last modification.

    The month is derived from the epoch day, so it does not depend on the
    session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.col("modificationTime") / F.lit(DAY_MS)).cast("int"))
    return files.groupBy("tablePath", F.date_format(day, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
    )


def stale_tables(files: DataFrame, as_of_ms: int, idle_days: int = 180) -> DataFrame:
    """Roots whose newest file is more than idle_days older than the as-of time."""
    last = files.groupBy("tablePath").agg(F.max("modificationTime").alias("last_modified"))
    age = F.lit(as_of_ms) - F.col("last_modified")
    return last.where(F.col("last_modified").isNotNull() & (age > F.lit(idle_days * DAY_MS))).select(
        "tablePath", "last_modified", F.floor(age / F.lit(DAY_MS)).cast("long").alias("idle_days")
    )


def size_bucket(size: str = "size") -> F.Column:
    """floor(log2(size)) exactly (bit length - 1); -1 for an empty file."""
    s = F.col(size)
    return F.when(s > 0, F.length(F.bin(s)) - 1).otherwise(F.lit(-1)).cast("int")


def file_size_histogram(files: DataFrame) -> DataFrame:
    return files.groupBy("tablePath", size_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
    )


def hidden_and_marker_files(files: DataFrame) -> DataFrame:
    """Hidden ('.') and marker ('_') files per table, outside the commit log."""
    kind = F.when(F.col("name").startswith("."), F.lit("hidden")).when(
        F.col("name").startswith("_"), F.lit("marker")
    )
    outside_log = ~P.under("path", F.concat(F.col("tablePath"), F.lit("/" + P.LOG_DIR)))
    return (
        files.where(outside_log)
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .groupBy("tablePath", "kind")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size").alias("bytes"),
            F.count(F.when(F.col("size") == 0, F.lit(1))).alias("zero_byte"),
        )
    )


def _log_files(files: DataFrame) -> DataFrame:
    return files.where(P.under("path", F.concat(F.col("tablePath"), F.lit("/" + P.LOG_DIR)))).withColumn(
        "_file", F.substring_index("path", "/", -1)
    )


def log_size_per_table(files: DataFrame) -> DataFrame:
    """Bytes of each table's log directory: commits, checkpoints and other files."""
    kind = (
        F.when(F.col("name").endswith(".json"), F.lit("commit"))
        .when(F.col("name").contains(".checkpoint."), F.lit("checkpoint"))
        .otherwise(F.lit("other"))
    )
    return (
        _log_files(files)
        .groupBy("tablePath", kind.alias("kind"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    )


def checkpoint_coverage(files: DataFrame) -> DataFrame:
    """Newest commit and checkpoint on storage and the commits a reader replays."""
    f = F.col("_file")
    commit = F.when(f.rlike(r"^\d{20}\.json$"), F.substring(f, 1, 20).cast("long"))
    checkpoint = F.when(f.rlike(r"^\d{20}\.checkpoint\.parquet$"), F.substring(f, 1, 20).cast("long"))
    per_table = (
        _log_files(files)
        .groupBy("tablePath")
        .agg(F.max(commit).alias("last_commit"), F.max(checkpoint).alias("last_checkpoint"))
        .where(F.col("last_commit").isNotNull())
    )
    return per_table.select(
        "tablePath",
        "last_commit",
        "last_checkpoint",
        F.coalesce(
            F.col("last_commit") - F.col("last_checkpoint"), F.col("last_commit") + F.lit(1)
        ).alias("to_replay"),
    )


def _files_per_directory(files: DataFrame) -> DataFrame:
    """Files and bytes directly in each directory: (tablePath, dir, n, b). ``dir`` is relative, '' for the root."""
    rest = P.rest_below("path", "tablePath")
    name = F.substring_index(rest, "/", -1)
    parent = F.left(rest, F.greatest(F.length(rest) - F.length(name) - 1, F.lit(0)))
    inside = files.where(rest.isNotNull()).select("tablePath", "size", parent.alias("dir"))
    return inside.groupBy("tablePath", "dir").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("b"))


def directory_sizes(files: DataFrame) -> DataFrame:
    """Files and bytes below every directory of each table tree, root included.

    Files are summed per directory first, so that only directories, not
    files, are repeated for each directory above them.
    """
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    above = F.array_distinct(above)  # 'root//x' names the root twice
    depth = F.when(F.col("dir") == "", F.lit(0)).otherwise(F.size(parts))
    return (
        _files_per_directory(files)
        .select("tablePath", F.explode(above).alias("dir"), "n", "b")
        .groupBy("tablePath", "dir")
        .agg(F.sum("n").alias("files"), F.sum("b").alias("bytes"))
        .select("tablePath", "dir", depth.cast("int").alias("depth"), "files", "bytes")
    )


def partition_values_per_table(files: DataFrame) -> DataFrame:
    """Distinct values of each key=value directory key, at any depth, per table.

    Only directories are split into segments, with their number of files. A
    column named twice in one directory path counts that directory's files once.
    """
    segments = F.filter(F.split("dir", "/"), lambda s: s.contains("="))
    names = F.transform(segments, lambda s: F.substring_index(s, "=", 1))
    columns = F.transform(
        segments,
        lambda s, i: F.struct(
            F.get(names, i).alias("column"),
            s.substr(F.length(F.get(names, i)) + 2, F.length(s)).alias("value"),
            (F.array_position(names, F.get(names, i)) == i + 1).alias("first"),
        ),
    )
    return (
        _files_per_directory(files)
        .select("tablePath", "n", F.explode(columns).alias("c"))
        .groupBy("tablePath", "c.column", "c.value")
        .agg(F.sum(F.when(F.col("c.first"), F.col("n"))).alias("n"))
        .groupBy("tablePath", "column")
        .agg(F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("files"))
    )


# Kinds of characters in a path that break matching between a listing, a
# table log (which percent-encodes) and URL handling: the kind name and the
# literal text that signals it.
PATH_ANOMALY_KINDS = (
    ("space", " "),
    ("plus", "+"),
    ("percent", "%"),
    ("colon", ":"),
)
DEFAULT_PARTITION_MARK = "=__HIVE_DEFAULT_PARTITION__/"


def path_anomalies(files: DataFrame) -> DataFrame:
    """One row per file and kind of troublesome character below its root."""
    rest = P.rest_below("path", "tablePath")
    kinds = [F.when(rest.contains(text), F.lit(kind)) for kind, text in PATH_ANOMALY_KINDS]
    kinds.append(
        F.when(F.concat(rest, F.lit("/")).contains(DEFAULT_PARTITION_MARK), F.lit("default_partition"))
    )
    found = F.filter(F.array(*kinds), lambda k: k.isNotNull())
    return files.select("tablePath", "path", F.explode(found).alias("kind"))
