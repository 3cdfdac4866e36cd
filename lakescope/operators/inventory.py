"""File inventory: turn a raw storage listing into one row per file.

A listing can hold directory entries and the same entry more than once (a
retried or overlapping listing). Every report starts from ``listed_files``,
which drops directories and keeps each (tablePath, path) once. The
de-duplication shuffles on (tablePath, path), so one table holding a third of
all files still spreads over every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.functions import paths as P
from lakescope.operators.joins import join_dimension


def listed_files(listing: DataFrame) -> DataFrame:
    """Files of a listing, one row per (tablePath, path), all listing columns kept."""
    # The name follows from the path; as a key it needs no sort-based aggregation.
    return listing.where(P.is_file()).dropDuplicates([c for c in listing.columns if c in ("tablePath", "path", "name")])


def file_stats(files: DataFrame, strict: bool = False) -> DataFrame:
    """Give each file its first-level directory and its partition and log flags.

    ``subPath`` is the first segment of the path below ``tablePath`` (the file
    name for a file in the root). By default a file is a partition file unless
    that segment ends in 'parquet' or is the log directory; ``strict`` counts
    only files inside a first-level key=value directory.
    """
    rest = P.rest_below("path", "tablePath")
    sub = P.first_segment(rest)
    flag = P.partition_dir_strict(rest) if strict else P.partition_dir(sub)
    return files.select(
        "tablePath",
        "path",
        "size",
        sub.alias("subPath"),
        flag.alias("partitionDir"),
        P.delta_log_dir(sub).alias("deltaLogDir"),
    )


def partition_files(stats: DataFrame) -> DataFrame:
    """Files in a partition directory, log files excluded."""
    return stats.where((F.col("partitionDir") == 1) & (F.col("deltaLogDir") == 0))


def files_in_partitions(files: DataFrame, strict: bool = False) -> DataFrame:
    """(tablePath, path, size, subPath) of the files that count as partition
    files: by the lenient rule, or with ``strict`` only those inside a
    first-level key=value directory."""
    return partition_files(file_stats(files, strict)).select("tablePath", "path", "size", "subPath")


def data_files(files: DataFrame) -> DataFrame:
    """Data files of a log-structured table: outside the log, not hidden, not markers.

    ``tablePath`` must already be spelt without a trailing '/'."""
    return files.where(
        ~P.under("path", F.concat(F.col("tablePath"), F.lit("/" + P.LOG_DIR)))
        & ~F.col("name").startswith(".")
        & ~F.col("name").startswith("_")
    )


def root_prefixes(path: str = "path", min_parts: int = 1, max_parts: int | None = None) -> F.Column:
    """Directory prefixes of a path, without a trailing '/', that could be a root.

    'dbfs:/a/b/c.parquet' gives ['dbfs:', 'dbfs:/a', 'dbfs:/a/b'] by default.
    ``min_parts`` and ``max_parts`` keep only prefixes of as many '/'-separated
    parts as the known roots have, so each file yields a few candidates.
    """
    parts = F.split(F.col(path), "/")
    top = F.size(parts) - 1
    if max_parts is not None:
        top = F.least(top, F.lit(max_parts))
    return F.transform(
        F.filter(F.sequence(F.lit(min_parts), F.greatest(top, F.lit(min_parts))), lambda k: k <= top),
        lambda k: F.array_join(F.slice(parts, 1, k), "/"),
    )


def attach_to_roots(files: DataFrame, roots: DataFrame) -> DataFrame:
    """Attach each file to every root (column ``root``) that contains it.

    Containment is a prefix match, which Spark cannot join on directly. Each
    file is exploded into those of its directory prefixes whose depth some
    root has (the depth range is a two-number aggregate of the roots), and
    equi-joined to the roots. One root can own a large share of all files, so
    the join is salted (see ``join_dimension``).
    """
    depth = F.size(F.split(F.col("root"), "/"))
    bounds = roots.agg(F.min(depth).alias("lo"), F.max(depth).alias("hi")).first()
    if bounds["lo"] is None:
        return files.withColumn("root", F.lit(None).cast("string")).limit(0)
    candidates = files.withColumn("_prefix", F.explode(root_prefixes("path", bounds["lo"], bounds["hi"])))
    keyed_roots = roots.select(F.col("root").alias("_prefix")).distinct()
    joined = join_dimension(candidates, keyed_roots, "_prefix", salt_by="path")
    return joined.withColumnRenamed("_prefix", "root")
