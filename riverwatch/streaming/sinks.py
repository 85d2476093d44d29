"""A keyed table that is replaced partition by partition, one atomic commit at a time.

Rows live under `<root>/runs/run=<run>/_k=<key>/`. A commit writes the new
content of the keys it touches as a fresh run, then appends a single log
file `(run, _k, seq, n)` to the log of the current generation; only runs
named in the log are visible, and each key shows its latest committed run.
The log append is the commit point, so a failure before it leaves the table
unchanged, and re-running the same run id overwrites its own folder
(idempotent retries of a micro-batch). Only files of touched keys are
rewritten, and a read opens only the run folders that hold a current key.

Every `compact_every` commits the log is compacted: the latest entry of each
key is written as the snapshot of a new generation, and a one-row append to
the generation list switches readers and writers to it. Reads therefore
cost one snapshot (a row per key) plus the commits since, however long the
table has been updated.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

LOG_SCHEMA = T.StructType([T.StructField("run", T.StringType()), T.StructField("_k", T.StringType()),
                           T.StructField("seq", T.LongType()), T.StructField("n", T.LongType())])
GEN_SCHEMA = T.StructType([T.StructField("gen", T.LongType()), T.StructField("seq", T.LongType())])


class KeyedRunTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, compact_every: int = 200):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.compact_every = compact_every

    @property
    def _runs(self) -> str:
        return f"{self.root}/runs"

    def _read_small(self, path: str, schema: T.StructType) -> DataFrame:
        """A small metadata table; empty when nothing was written yet (the folder is listed eagerly)."""
        try:
            found = self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return self.spark.createDataFrame([], schema)
            raise
        return found

    def generation(self) -> int:
        g = self._read_small(f"{self.root}/_generations", GEN_SCHEMA).agg(F.max("gen")).first()[0]
        return g or 0

    def log(self, gen: int | None = None) -> DataFrame:
        """Commit records visible in generation `gen` (the current one by default): its snapshot and its log."""
        gen = self.generation() if gen is None else gen
        entries = self._read_small(f"{self.root}/_log/gen={gen}", LOG_SCHEMA)
        if gen > 0:
            entries = self._read_small(f"{self.root}/_snapshot/gen={gen}", LOG_SCHEMA).unionByName(entries)
        return entries

    def committed(self, run: str) -> bool:
        return self.log().filter(F.col("run") == run).limit(1).count() > 0

    def _current(self, log: DataFrame) -> DataFrame:
        """Latest entry of every key: one row per key."""
        return (log.groupBy("_k").agg(F.max(F.struct("seq", "run", "n")).alias("_l"))
                .select("_k", F.col("_l")["run"].alias("run"), F.col("_l")["seq"].alias("seq"),
                        F.col("_l")["n"].alias("n")))

    def read(self) -> DataFrame:
        """Current rows: for every key, the rows of its latest committed run."""
        current = self._current(self.log()).filter(F.col("n") > 0)
        # One path per run holding a current key; bounded by the number of keys.
        runs = [r["run"] for r in current.select("run").distinct().collect()]
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType(list(self.schema.fields) + [T.StructField("run", T.StringType()),
                                                        T.StructField("_k", T.StringType())])
        data = (self.spark.read.schema(full).option("basePath", self._runs)
                .parquet(*[f"{self._runs}/run={r}" for r in runs]))
        return data.join(current.select("run", "_k"), ["run", "_k"], "left_semi").select(*self.schema.fieldNames())

    def commit(self, rows: DataFrame, run: str, touched_keys: DataFrame | None = None) -> bool:
        """Make `rows` the whole content of the keys they carry (plus `touched_keys`, which may become empty).

        Returns False when this run was already committed.
        """
        if self.committed(run):
            return False
        k = F.col(self.key).cast("string")
        out = rows.select(*self.schema.fieldNames()).withColumn("_k", k)
        # Keys are hash buckets or days of summary tables, so one task and one file per key stay small.
        out.repartition("_k").write.mode("overwrite").partitionBy("_k").parquet(f"{self._runs}/run={run}")
        keys = out.groupBy("_k").agg(F.count(F.lit(1)).alias("n"))
        if touched_keys is not None:
            extra = touched_keys.select(F.col(self.key).cast("string").alias("_k")).distinct()
            keys = keys.unionByName(extra.join(keys, "_k", "left_anti").withColumn("n", F.lit(0).cast("long")))
        gen = self.generation()
        # Later commits must sort later even if the clock steps back.
        last = self.log(gen).agg(F.max("seq")).first()[0] or 0
        seq = max(time.time_ns(), last + 1)
        (keys.select(F.lit(run).alias("run"), "_k", F.lit(seq).cast("long").alias("seq"), "n")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_log/gen={gen}"))
        if self.compact_every and self._commits_in(gen) >= self.compact_every:
            self.compact(gen)
        return True

    def _commits_in(self, gen: int) -> int:
        return self._read_small(f"{self.root}/_log/gen={gen}", LOG_SCHEMA).select("run").distinct().count()

    def compact(self, gen: int | None = None) -> int:
        """Start a new generation whose snapshot holds the latest entry of every key; returns its number."""
        gen = self.generation() if gen is None else gen
        current = self._current(self.log(gen))
        current.select(*LOG_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/_snapshot/gen={gen + 1}")
        (self.spark.createDataFrame([(gen + 1, time.time_ns())], GEN_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_generations"))
        return gen + 1

    def stage(self, rows: DataFrame, run: str) -> DataFrame:
        """Write `rows` once to a staging folder of this run and return them read back from files.

        A micro-batch is executed exactly once this way; everything after reads the staged files.
        """
        path = f"{self.root}/staging/run={run}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def upsert(self, updates: DataFrame, id_cols: list[str], run: str) -> bool:
        """Replace rows by `id_cols` with `updates`, rewriting only the keys the updates touch.

        Returns False when the run was already committed or brings no rows
        (such as the batch a stream runs only to advance its watermark).
        """
        if self.committed(run):
            return False
        upd = self.stage(updates.select(*self.schema.fieldNames()), run)
        if upd.limit(1).count() == 0:
            return False
        touched = upd.select(self.key).distinct()
        old = self.read().join(touched, self.key, "left_semi").join(upd.select(*id_cols), id_cols, "left_anti")
        return self.commit(old.unionByName(upd), run)
