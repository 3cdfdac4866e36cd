"""Read a profiled table's rows, whatever its format.

A catalog table is read through the catalog. A log-structured table that
Spark cannot register (no connector installed) is read from the files of its
current version only, rebuilt from its commit log: reading its folder whole
would also count removed files. Only the current files are named to the scan, so
removed ones are never opened and no row is shuffled to leave them out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakescope import schemas
from lakescope.operators import deltalog as L
from lakescope.sources.deltalog import canonical_root, log_files, logs_without_start, read_log, read_log_files
from lakescope.sources.listing import default_filesystem


def has_commit_log(spark: SparkSession, root: str) -> bool:
    """True if commit files exist under the root's log directory."""
    try:
        found = spark.read.format("text").load(f"{root.rstrip('/')}/_delta_log/*.json").limit(1).count()
    except AnalysisException:
        return False
    return found > 0


def read_table(spark: SparkSession, table: str | None = None, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows of a table named in the catalog, or of a table folder at ``path``.

    With a commit log, a current file that storage has lost is an error.
    """
    if table is not None:
        return spark.table(table)
    if path is None:
        raise ValueError("name a table or a path")
    if has_commit_log(spark, path):
        root = canonical_root(path)
        log = read_log(spark, [root])
        if not L.hidden_rows(log).where("deleted_rows > 0").isEmpty():
            raise ValueError(f"{root} hides rows by deletion vectors, which a plain read would return; live_row_counts counts them right")
        # Spark's driver lists every file of a scan, so it holds these names in any case.
        live = [re.sub(r"([\[\]{}*?\\])", r"\\\1", r.path) for r in L.live_files(log).select("path").toLocalIterator()]
        if not live:
            return spark.read.format(fmt).load(path).where(F.lit(False))
        return spark.read.format(fmt).option("basePath", root).load(live)
    return spark.read.format(fmt).load(path)


def _footers(filesystem: Callable[[str], tuple[object, str]] | None):
    resolve = filesystem or default_filesystem()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for batch in batches:
            rows, errors = [], []
            for path in batch.column("path").to_pylist():
                try:
                    handle, native = resolve(path)
                    with handle.open_input_file(native) as file:
                        rows.append(pq.read_metadata(file).num_rows)
                    errors.append(None)
                except Exception as err:  # a lost or damaged file makes its table's count unknown, not the job fail
                    rows.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.int64()), pa.array(errors, pa.string())], [*batch.schema.names, "rows", "error"])

    return run


def live_row_counts(
    spark: SparkSession, roots: Iterable[str], filesystem: Callable[[str], tuple[object, str]] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Count the current rows of log-structured Parquet tables without reading their data.

    Each current file's rows come from its footer, less those that its deletion
    vector hides. Returns ``(counts, errors)``: tablePath, row_count and
    deleted_rows for every table with a log, and error rows. The counts of a table
    whose log is incomplete, or one of whose files cannot be read, are null.
    """
    chosen = log_files(spark, roots, filesystem)
    log = read_log_files(spark, chosen)
    files = L.hidden_rows(log).repartition(spark.sparkContext.defaultParallelism * 4, "path")
    files = files.mapInArrow(_footers(filesystem), "tablePath string, path string, deleted_rows long, rows long, error string").checkpoint()
    unread = files.where("error IS NOT NULL").select(F.col("path").alias("object"), F.lit("count").alias("stage"), F.col("error").alias("message"))
    broken = L.log_errors(log).unionByName(logs_without_start(chosen)).checkpoint()
    failed = broken.select(F.col("object").alias("tablePath")).union(files.where("error IS NOT NULL").select("tablePath")).distinct()
    counts = files.groupBy("tablePath").agg(F.sum(F.col("rows") - F.col("deleted_rows")).alias("row_count"), F.sum("deleted_rows").alias("deleted_rows"))
    counts = chosen.select("tablePath").distinct().join(counts, "tablePath", "left").fillna(0, ["row_count", "deleted_rows"])
    known = F.col("_failed").isNull()
    counts = counts.join(failed.withColumn("_failed", F.lit(True)), "tablePath", "left")
    counts = counts.select("tablePath", *(F.when(known, F.col(c)).alias(c) for c in ("row_count", "deleted_rows")))
    return counts, broken.unionByName(unread).select(*schemas.ERRORS.fieldNames())
