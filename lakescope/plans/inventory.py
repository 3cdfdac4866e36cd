"""Load, validate and keep the file inventory.

``load_file_inventory`` reads a raw storage listing with its schema, drops
directory entries, sets invalid rows aside in a quarantine with a reason and
writes one clean row per (tablePath, path) with the file's first-level
directory and partition and log flags. The write is resumable: the inventory
is built in committed batches of table roots, so a run stopped part way
resumes with the unfinished roots only and never writes a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakescope import schemas
from lakescope.functions import paths as P
from lakescope.operators.joins import join_dimension
from lakescope.session import new_run_dir
from lakescope.sinks.batches import ResumableWriter
from lakescope.sources.exports import LakeExport

# Inventory batches: a restart repeats only the unfinished ones. More of them
# suit a larger lake.
BATCHES = 4
#: When the second listing of an export was taken, 2026-12-08 00:00 UTC.
LATER_LISTING_MS = 1_796_601_600_000


def quarantine_reason() -> F.Column:
    """Why a listed file cannot enter the inventory, or NULL if it can."""
    return (
        F.when(F.col("path").isNull(), F.lit("path is null"))
        .when(F.col("tablePath").isNull(), F.lit("tablePath is null"))
        .when(F.col("size").isNull(), F.lit("size is null"))
        .when(F.col("size") < 0, F.lit("size is negative"))
        .when(~P.under("path", "tablePath"), F.lit("path is not below tablePath"))
    )


def split_listing(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid files, quarantined files with a ``reason`` column)."""
    files = listing.where(F.coalesce(P.is_file(), F.lit(True))).withColumn("reason", quarantine_reason())
    valid = files.where(F.col("reason").isNull()).drop("reason")
    bad = files.where(F.col("reason").isNotNull())
    return valid, bad


def clean_inventory(valid: DataFrame) -> DataFrame:
    """One inventory row per (tablePath, path) with directory and flags."""
    rest = P.rest_below("path", "tablePath")
    sub = P.first_segment(rest)
    return valid.dropDuplicates(["tablePath", "path", "name"]).select(
        "tablePath",
        "path",
        "name",
        "size",
        "modificationTime",
        sub.alias("subPath"),
        P.partition_dir(sub).alias("partitionDir"),
        P.delta_log_dir(sub).alias("deltaLogDir"),
    )


def write_inventory(
    listing: DataFrame, out: str, batches: int = BATCHES, stop_after: int | None = None
) -> ResumableWriter:
    """Write the quarantine and the clean inventory under ``out``, resumably.

    Rows are batched by table root; each batch is de-duplicated on its own,
    which is exact because equal (tablePath, path) rows share a root. The
    batch count is fixed by the first run and reused by restarts.
    """
    spark = listing.sparkSession
    valid, bad = split_listing(listing)
    writer = ResumableWriter(spark, f"{out}/inventory")
    writer.fix_batches(batches)
    if not writer.committed():
        # the quarantine is a pure function of the listing: written whole, once per job
        bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    writer.run(valid, "tablePath", clean_inventory, stop_after=stop_after)
    return writer


def read_inventory(writer: ResumableWriter) -> DataFrame:
    return writer.read(schemas.INVENTORY)


LOAD_FILE_INVENTORY_SQL = """WITH f AS (
  SELECT DISTINCT ON (tablePath, path) * FROM fs_listing
  WHERE coalesce(size > 0 OR NOT ends_with(name, '/'), true)
),
v AS (
  SELECT * FROM f
  WHERE path IS NOT NULL AND tablePath IS NOT NULL AND size IS NOT NULL AND size >= 0
    AND starts_with(path, tablePath || '/')
),
s AS (SELECT *, split_part(substr(path, length(tablePath) + 2), '/', 1) AS subPath FROM v)
SELECT tablePath, path, name, size, modificationTime, subPath,
       CASE WHEN ends_with(subPath, 'parquet') OR subPath = '_delta_log' THEN 0 ELSE 1 END::INTEGER AS partitionDir,
       CASE WHEN subPath = '_delta_log' THEN 1 ELSE 0 END::INTEGER AS deltaLogDir
FROM s"""


def load_file_inventory(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate an exported listing and write the clean inventory; return it."""
    target = out or new_run_dir(spark, "inventory")
    writer = write_inventory(LakeExport(spark, folder).listing, target)
    return read_inventory(writer)


def resume_file_inventory(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the inventory as a job stopped after half of its batches and then restarted.

    The second run finds the committed batches, writes only the rest, and the
    result equals one uninterrupted run.
    """
    target = out or new_run_dir(spark, "inventory")
    listing = LakeExport(spark, folder).listing
    write_inventory(listing, target, stop_after=BATCHES // 2)
    writer = write_inventory(listing, target)
    return read_inventory(writer)


def refresh_inventory(previous: DataFrame, listing: DataFrame, refreshed_at_ms: int) -> DataFrame:
    """Refresh a stored inventory from a new listing.

    ``previous`` has the inventory columns plus ``status`` and ``retiredAt``
    (as this function returns them; plain inventory rows are accepted too).
    Files only in the new listing are inserted ('new'), files whose size or
    modification time changed are updated ('changed'), others stay
    ('unchanged'), and files no longer listed are kept as 'retired' with the
    refresh time, so the inventory keeps a record of what disappeared. One
    full outer join on (tablePath, path); no row is dropped.
    """
    valid, _ = split_listing(listing)
    current = clean_inventory(valid)
    prev = previous
    if "retiredAt" not in prev.columns:
        prev = prev.withColumn("retiredAt", F.lit(None).cast("long"))
    old = prev.select(
        "tablePath", "path", *[F.col(c).alias(f"_old_{c}") for c in schemas.INVENTORY.fieldNames()[2:]],
        F.col("retiredAt").alias("_old_retiredAt"),
        F.lit(True).alias("_had"),
    )
    cur = current.withColumn("_seen", F.lit(True))
    both = old.join(cur, ["tablePath", "path"], "full_outer")
    was_live = F.col("_had").isNotNull() & F.col("_old_retiredAt").isNull()
    changed = ~F.col("size").eqNullSafe(F.col("_old_size")) | ~F.col("modificationTime").eqNullSafe(
        F.col("_old_modificationTime")
    )
    status = (
        F.when(F.col("_seen").isNull(), F.lit("retired"))
        .when(~was_live, F.lit("new"))
        .when(changed, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    keep_old = F.col("_seen").isNull()
    cols = [
        F.when(keep_old, F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c)
        for c in schemas.INVENTORY.fieldNames()[2:]
    ]
    retired_at = F.when(keep_old, F.coalesce("_old_retiredAt", F.lit(refreshed_at_ms))).cast("long")
    return both.select("tablePath", "path", *cols, status.alias("status"), retired_at.alias("retiredAt"))


STORED_INVENTORY = "tbl_file_inventory"


def refresh_stored_inventory(store, listing: DataFrame, refreshed_at_ms: int) -> DataFrame:
    """Refresh the inventory kept in a bookkeeping store from a new listing.

    The first run starts from an empty inventory (every file is 'new'); each
    later run refreshes the stored version and writes the result as the next
    version, so retired files stay on record with the time they vanished.
    """
    if store.exists(STORED_INVENTORY):
        previous = store.read(STORED_INVENTORY)
    else:
        spark = listing.sparkSession
        previous = spark.createDataFrame([], schemas.INVENTORY)
    return store.replace(STORED_INVENTORY, refresh_inventory(previous, listing, refreshed_at_ms))


def refresh_listed_roots(stored: DataFrame, listing: DataFrame, refreshed_at_ms: int) -> DataFrame:
    """Refresh an inventory from a listing of some table roots; files of the others stay as they are, with status 'not listed'."""
    roots = listing.select("tablePath").distinct().withColumn("_listed", F.lit(True))
    marked = join_dimension(stored, roots, "tablePath", "left", salt_by="path")
    rest = marked.where("_listed IS NULL").select(*stored.columns, F.lit("not listed").alias("status"), F.lit(None).cast("long").alias("retiredAt"))
    return refresh_inventory(marked.where("_listed").select(*stored.columns), listing, refreshed_at_ms).unionByName(rest)


def incremental_inventory_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the inventory of an export's first listing from its second one, taken a week later."""
    ex = LakeExport(spark, folder)
    first, later = (listing.withColumn("tablePath", P.trim_slash("tablePath")) for listing in (ex.listing, ex.later_listing))
    return refresh_listed_roots(clean_inventory(split_listing(first)[0]), later, LATER_LISTING_MS)


INCREMENTAL_INVENTORY_REFRESH_SQL = f"""WITH a AS (
  SELECT DISTINCT regexp_replace(tablePath, '/$', '') AS root, path, size, modificationTime FROM fs_listing WHERE size > 0 OR NOT ends_with(name, '/')
),
b AS (
  SELECT DISTINCT regexp_replace(tablePath, '/$', '') AS root, path, size, modificationTime FROM fs_listing_later WHERE size > 0 OR NOT ends_with(name, '/')
)
SELECT coalesce(a.path, b.path) AS path, CASE
    WHEN coalesce(a.root, b.root) NOT IN (SELECT regexp_replace(tablePath, '/$', '') FROM fs_listing_later) THEN 'not listed'
    WHEN b.path IS NULL THEN 'retired' WHEN a.path IS NULL THEN 'new'
    WHEN a.size IS DISTINCT FROM b.size OR a.modificationTime IS DISTINCT FROM b.modificationTime THEN 'changed' ELSE 'unchanged' END AS status
FROM a FULL JOIN b ON a.root = b.root AND a.path = b.path"""
