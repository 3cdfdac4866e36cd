"""Approximate reports: bounded-memory sketches instead of exact distincts.

Every estimate merges per-task sketches, so a table's state stays a few
kilobytes however many files it has and however skewed the lake is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakescope.functions import paths as P
from lakescope.operators import inventory as I
from lakescope.sources.exports import LakeExport

# HyperLogLog sketch size (log2 of buckets): relative standard error about
# 1.04 / sqrt(2^14) = 0.8%; small sets are counted exactly by the sketch's
# list and set modes.
PARTITION_SKETCH_LG_K = 14

# Relative standard deviation for the lake-wide distinct file count.
DISTINCT_FILES_RSD = 0.005

# Rank error of the quantile summaries: 1 / accuracy of the file count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_partition_count_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct first-level partitions per table from HyperLogLog sketches.

    A sketch ignores repeats, so repeated listing rows need no de-duplication
    shuffle: the only shuffle merges one small sketch per table and task.
    """
    files = LakeExport(spark, folder).listing.where(P.is_file())
    parts = I.files_in_partitions(files)
    return parts.groupBy("tablePath").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("subPath", PARTITION_SKETCH_LG_K)).alias("partitions_count")
    )


def approx_file_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile file size per table, with an exact file count."""
    files = I.listed_files(LakeExport(spark, folder).listing)
    q = F.percentile_approx("size", list(QUANTILES), QUANTILE_ACCURACY)
    return files.groupBy("tablePath").agg(F.count(F.lit(1)).alias("files"), q.alias("_q")).select(
        "tablePath",
        "files",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_files(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct file paths in the whole listing, estimated with HyperLogLog++."""
    files = LakeExport(spark, folder).listing.where(P.is_file())
    return files.agg(F.approx_count_distinct("path", DISTINCT_FILES_RSD).cast("long").alias("files"))
