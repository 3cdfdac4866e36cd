"""Streaming jobs over an export's listing and commit log.

Each job reads its relation as a file stream with the fixed schema, runs the
query until everything available is consumed, then reads back the kept
result. Checkpoint and output live under one run folder in the shared work
folder; calling ``run`` again with the same folder resumes from the saved
state and offsets instead of starting over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakescope.session import new_run_dir
from lakescope.sources.exports import RELATIONS, relation_path
from lakescope.streaming import state as ST


def read_stream(spark: SparkSession, folder: str, relation: str, files_per_trigger: int | None = None) -> DataFrame:
    """A relation of an export as a file stream. A relation stored as a single
    file is streamed from its folder through a file-name filter, since a file
    stream source watches folders. ``files_per_trigger`` bounds a micro-batch;
    by default one takes all files that are there."""
    path = relation_path(folder, relation)
    reader = spark.readStream.schema(RELATIONS[relation])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_storage_totals(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    ST.use_rocksdb_state(spark)
    stream = ST.storage_totals_stream(read_stream(spark, folder, "fs_listing"))
    ST.run_until_drained(stream, f"{run_dir}/out", f"{run_dir}/checkpoint", mode="update")
    return ST.storage_totals_result(spark, f"{run_dir}/out")


def run_live_files(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    ST.use_rocksdb_state(spark)
    stream = ST.live_state_stream(read_stream(spark, folder, "log_actions"))
    ST.run_until_drained(stream, f"{run_dir}/out", f"{run_dir}/checkpoint", mode="update")
    return ST.live_files_result(spark, f"{run_dir}/out")


def run_commit_rate(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    stream = ST.commit_rate_stream(read_stream(spark, folder, "log_actions"))
    ST.run_until_drained(stream, f"{run_dir}/out", f"{run_dir}/checkpoint", mode="append")
    return ST.commit_rate_result(spark, f"{run_dir}/out")


def streaming_storage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-table storage totals kept by a streaming query over the listing."""
    return run_storage_totals(spark, folder, new_run_dir(spark, "stream-storage-totals"))


def streaming_live_files(spark: SparkSession, folder: str) -> DataFrame:
    """Live file count and bytes per table kept by a streaming query over the log."""
    return run_live_files(spark, folder, new_run_dir(spark, "stream-live-files"))


def streaming_commit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Commits per table and hour, each hour marked closed once the watermark has passed it."""
    return run_commit_rate(spark, folder, new_run_dir(spark, "stream-commit-rate"))


STREAMING_LIVE_FILES_SQL = r"""WITH la AS (SELECT DISTINCT * FROM log_actions),
b AS (
  SELECT *, split_part(commit_path, '/_delta_log/', 1) AS root,
         TRY_CAST(NULLIF(regexp_extract(commit_path, '/_delta_log/(\d{20})\.json$', 1), '') AS BIGINT) AS version
  FROM la
),
actions AS (
  SELECT root, version, replace(replace(replace("add".path, '%20', ' '), '%3A', ':'), '%25', '%') AS rel,
         1 AS is_add, "add".size AS size FROM b WHERE "add" IS NOT NULL
  UNION ALL
  SELECT root, version, replace(replace(replace(remove.path, '%20', ' '), '%3A', ':'), '%25', '%'), 0, NULL
  FROM b WHERE remove IS NOT NULL
),
decided AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY root, rel ORDER BY version DESC, is_add DESC, size DESC) AS r FROM actions
  ) WHERE r = 1
),
roots AS (SELECT root, max(version) AS version FROM b GROUP BY root
          HAVING count(*) FILTER (WHERE "add" IS NOT NULL OR remove IS NOT NULL) > 0)
SELECT roots.root AS tablePath, roots.version,
       count(d.rel) FILTER (WHERE d.is_add = 1) AS live_files,
       coalesce(sum(d.size) FILTER (WHERE d.is_add = 1), 0)::BIGINT AS live_bytes
FROM roots LEFT JOIN decided d ON d.root = roots.root
GROUP BY roots.root, roots.version"""
