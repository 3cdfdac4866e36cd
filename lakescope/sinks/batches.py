"""Resumable batch output: a large job written in independent, committed parts.

Work is split into a fixed number of batches by a hash of a key column (a
table root), so every key always lands in the same batch. Each batch is
written to its own attempt folder and then committed by writing a one-row
marker naming that attempt. A batch counts as done only once its marker
exists; a run stopped part way leaves finished batches committed and
unfinished ones invisible, so a restart redoes only what is missing and no
row is ever read twice. Markers are tiny single-file writes, which are atomic
on object stores as well as on file systems. With several batches the input
is first staged once, partitioned by batch, so each batch job reads only its
own partition folder instead of scanning the whole input again. A few batches
run side by side, so that the tail of one does not leave the cluster idle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKERS = "_committed"
PLAN = "_plan"
# Marker number of the staged input, kept among the batch markers.
STAGED = -1
# Batches written at the same time.
AT_ONCE = 4


def _missing(err: AnalysisException) -> bool:
    """True when the error says the path does not exist yet (a first run)."""
    return err.getCondition() == "PATH_NOT_FOUND"


def batch_of(key: str, batches: int) -> F.Column:
    """Deterministic batch number of a key: the same on every run and retry."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(batches)).cast("int")


class ResumableWriter:
    """Write ``batches`` committed parts under ``root`` and read them back whole."""

    def __init__(self, spark: SparkSession, root: str, batches: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batches = batches

    def fix_batches(self, wanted: int) -> int:
        """Record the batch count on first use and reuse it on every restart,
        so a key never moves to another batch between runs.

        A single-batch run records nothing: a restart finds its one marker (or
        none) and needs no plan.
        """
        try:
            self.batches = self.spark.read.schema("batches INT").json(f"{self.root}/{PLAN}").first()["batches"]
            return self.batches
        except AnalysisException as err:
            if not _missing(err):
                raise
        if self.committed():
            self.batches = 1
            return self.batches
        if wanted > 1:
            self.batches = wanted
            plan = self.spark.createDataFrame([(wanted,)], "batches INT").coalesce(1)
            plan.write.mode("errorifexists").json(f"{self.root}/{PLAN}")
        else:
            self.batches = 1
        return self.batches

    def committed(self) -> dict[int, str]:
        """Batch number -> committed attempt folder. Bounded by ``batches`` rows."""
        try:
            rows = self.spark.read.schema("batch INT, attempt STRING").json(f"{self.root}/{MARKERS}").collect()
        except AnalysisException as err:
            if _missing(err):
                return {}
            raise
        return {r["batch"]: r["attempt"] for r in rows}

    def _commit(self, batch: int, attempt: str) -> None:
        marker = self.spark.createDataFrame([(batch, attempt)], "batch INT, attempt STRING")
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/{MARKERS}/batch={batch}")

    def run(
        self,
        source: DataFrame,
        key: str,
        build: Callable[[DataFrame], DataFrame],
        stop_after: int | None = None,
    ) -> int:
        """Build and commit every pending batch; return how many were written.

        ``build`` turns the source rows of one batch into output rows.
        ``stop_after`` ends the run after that many batches, as an
        interruption would.
        """
        done = self.committed()
        pending = [b for b in range(self.batches) if b not in done]
        if not pending:
            return 0
        keyed = self._staged(source, key, done)

        def write(batch: int) -> None:
            attempt = f"{self.root}/batch={batch}/attempt={uuid.uuid4().hex}"
            build(keyed.where(F.col("_batch") == batch).drop("_batch")).write.parquet(attempt)
            self._commit(batch, attempt)

        chosen = pending[:stop_after]
        with ThreadPoolExecutor(AT_ONCE) as pool:
            list(pool.map(write, chosen))
        return len(chosen)

    def _staged(self, source: DataFrame, key: str, done: dict[int, str]) -> DataFrame:
        """The source with its batch number, read so that one batch reads only
        its own rows.

        With several batches the source is written once, partitioned by
        batch, and committed like a batch (number -1); every batch job then
        reads its own partition folder, so the input is scanned twice in all
        rather than once per batch. A single batch reads the source directly.
        """
        keyed = source.withColumn("_batch", batch_of(key, self.batches))
        if self.batches == 1:
            return keyed
        staged = done.get(STAGED)
        if staged is None:
            staged = f"{self.root}/staged/attempt={uuid.uuid4().hex}"
            # Few files for each batch, and several tasks for a batch with much of the data.
            keyed.hint("rebalance", F.col("_batch")).write.partitionBy("_batch").parquet(staged)
            self._commit(STAGED, staged)
        schema = keyed.schema
        return self.spark.read.schema(schema).parquet(staged)

    def complete(self) -> bool:
        done = self.committed()
        return all(b in done for b in range(self.batches))

    def read(self, schema) -> DataFrame:
        """Union of all committed batches."""
        done = self.committed()
        paths = [done[b] for b in sorted(done) if b != STAGED]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
