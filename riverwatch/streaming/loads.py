"""Streaming loads of observations: clean table, latest value per series, station alert state, daily stats.

Every stream reads observation files with Structured Streaming, joins the
reference tables as static DataFrames and writes through `foreachBatch`
into restart-safe sinks. Progress lives in the query's checkpoint folder,
so a stopped job resumes at the first uncommitted micro-batch; sinks are
written idempotently per batch id, so a re-run batch is neither lost nor doubled.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from riverwatch.functions.classes import alert_code
from riverwatch.functions.values import is_clean, is_valid, ts_lit
from riverwatch.operators.alerts import alert_levels
from riverwatch.operators.observations import checked_observations, level_series, values_in_id_range
from riverwatch.schemas import TABLES
from riverwatch.streaming.sinks import KeyedRunTable

# Hash buckets of keyed sink tables: a micro-batch rewrites only the buckets it touches.
SINK_BUCKETS = 64


@dataclass
class StreamPaths:
    source: str          # folder the observation files arrive in
    checkpoint: str      # query progress and state
    target: str          # sink table root
    glob: str | None = None


def observation_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TABLES["observaciones"])
    if paths.glob:
        reader = reader.option("pathGlobFilter", paths.glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(paths.source)


def _run(query_writer, paths: StreamPaths, available_now: bool = True):
    q = query_writer.option("checkpointLocation", paths.checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(SINK_BUCKETS)).cast("int")


# ---------------------------------------------------------------------------
# Clean observation table
# ---------------------------------------------------------------------------

CHECKED_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()), T.StructField("series_id", T.LongType()),
    T.StructField("timestart", T.TimestampType()), T.StructField("timeend", T.TimestampType()),
    T.StructField("valor", T.FloatType()), T.StructField("reason", T.StringType())])
LOADED_SCHEMA = T.StructType(list(CHECKED_SCHEMA.fields) + [T.StructField("block", T.LongType()),
                                                           T.StructField("batch", T.LongType())])


# Observation ids per folder block of the loaded table; a micro-batch lists only the blocks its ids fall in.
ID_BLOCK = 1 << 22


def _id_block(col: str) -> F.Column:
    return F.floor(F.col(col) / F.lit(ID_BLOCK)).cast("bigint")


def loaded_ids_in_blocks(spark: SparkSession, target: str, blocks: list[int] | None,
                         before_batch: int) -> DataFrame | None:
    """Ids already loaded by earlier micro-batches in the given id blocks (all blocks when `blocks` is None).

    None when nothing of it exists yet.
    """
    if blocks is not None and not blocks:
        return None
    if blocks is None:
        path = target
    else:
        names = sorted(blocks)
        pattern = str(names[0]) if len(names) == 1 else "{" + ",".join(str(b) for b in names) + "}"
        path = f"{target}/block={pattern}"
    try:
        loaded = spark.read.schema(LOADED_SCHEMA).option("basePath", target).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return loaded.filter(F.col("batch") < before_batch).select("obs_id")


def load_observations_stream(spark: SparkSession, paths: StreamPaths, values: DataFrame, series: DataFrame,
                             as_of: datetime, files_per_batch: int | None = None, available_now: bool = True):
    """Validate and deduplicate arriving observations into `<target>/block=<b>/batch=<id>` (clean and quarantined rows).

    Ids already loaded are dropped by an anti join with the loaded table
    itself, not with query state, so nothing grows with the number of ids
    ever streamed. Only the id blocks a micro-batch touches are listed, and
    only rows of earlier batches count, so a re-run batch sees what its
    first attempt saw. Each batch replaces just its own (block, batch)
    folders, with a `reason` (NULL for clean rows).
    """
    stream = observation_stream(spark, paths, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["id"])
        blocks = [r[0] for r in fresh.select(_id_block("id")).distinct().collect()]
        seen = loaded_ids_in_blocks(spark, paths.target, blocks, batch_id)
        if seen is not None:
            fresh = fresh.join(seen, fresh["id"] == seen["obs_id"], "left_anti")
        checked = checked_observations(fresh, values_in_id_range(values, fresh), series, as_of)
        (checked.withColumn("block", _id_block("obs_id")).withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("block", "batch").parquet(paths.target))

    return _run(stream.writeStream.foreachBatch(write_batch), paths, available_now)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(LOADED_SCHEMA).parquet(target)


def loaded_clean(spark: SparkSession, target: str) -> DataFrame:
    return (read_loaded(spark, target).filter(F.col("reason").isNull())
            .select("obs_id", "series_id", "timestart", "timeend", "valor"))


def loaded_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return (read_loaded(spark, target).filter(F.col("reason").isNotNull())
            .select("obs_id", "series_id", "timestart", "timeend", "reason"))


# ---------------------------------------------------------------------------
# Latest valid value per series
# ---------------------------------------------------------------------------

LATEST_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("last_time", T.TimestampType()),
    T.StructField("valor", T.FloatType()), T.StructField("obs_id", T.LongType()),
    T.StructField("bucket", T.IntegerType())])


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """Per key the row with the greatest instant, then the greatest id."""
    return rows.groupBy(key).agg(F.max(F.struct("last_time", "obs_id", "valor")).alias("_m")).select(key, "_m.*")


def _batch_readings(batch: DataFrame, values: DataFrame, as_of: datetime) -> DataFrame:
    """Valid readings of a micro-batch; only the values within its range of ids are read."""
    known = batch.filter(F.col("timestart") <= ts_lit(as_of))
    v = values_in_id_range(values, known).filter(is_valid(F.col("valor")))
    return known.join(v, F.col("id") == v["obs_id"]).select(
        "series_id", F.col("timestart").alias("last_time"), "obs_id", "valor")


def latest_value_stream(spark: SparkSession, paths: StreamPaths, values: DataFrame, as_of: datetime,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Upsert the latest valid reading of every series (greatest instant, then greatest id).

    A batch's latest readings are compared with the table's, so late rows never replace newer ones and the query keeps no
    state of its own.
    """
    table = KeyedRunTable(spark, paths.target, LATEST_SCHEMA, "bucket")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        run = f"b{batch_id:012d}"
        if table.committed(run):
            return
        rows = _latest(_batch_readings(batch, values, as_of), "series_id").withColumn("bucket", _bucket("series_id"))
        rows = table.stage(rows.select(*LATEST_SCHEMA.fieldNames()), f"{run}-in")
        before = table.read().join(rows.select("series_id"), "series_id", "left_semi")
        merged = _latest(rows.unionByName(before), "series_id").withColumn("bucket", _bucket("series_id"))
        table.upsert(merged, ["series_id"], run)

    return _run(observation_stream(spark, paths, files_per_batch).writeStream.foreachBatch(upsert), paths, available_now)


def read_latest_values(spark: SparkSession, target: str) -> DataFrame:
    return KeyedRunTable(spark, target, LATEST_SCHEMA, "bucket").read().drop("bucket")


# ---------------------------------------------------------------------------
# Station alert state
# ---------------------------------------------------------------------------

STATE_SCHEMA = T.StructType([
    T.StructField("unid", T.LongType()), T.StructField("last_time", T.TimestampType()),
    T.StructField("obs_id", T.LongType()), T.StructField("valor", T.FloatType()), T.StructField("est", T.StringType()),
    T.StructField("bucket", T.IntegerType())])

CHANGE_SCHEMA = T.StructType([
    T.StructField("unid", T.LongType()), T.StructField("last_time", T.TimestampType()),
    T.StructField("valor", T.FloatType()), T.StructField("previous_est", T.StringType()),
    T.StructField("est", T.StringType()), T.StructField("batch", T.LongType())])


def alert_state_stream(spark: SparkSession, paths: StreamPaths, values: DataFrame, series: DataFrame,
                       alturas: DataFrame, as_of: datetime, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Upsert each station's latest level and alert state; log a change row whenever the state changes."""
    lv = series.filter(level_series(series)).select(F.col("id").alias("series_id"),
                                                     F.col("estacion_id").alias("unid"))
    levels = alert_levels(alturas)
    table = KeyedRunTable(spark, f"{paths.target}/state", STATE_SCHEMA, "bucket")
    changes_root = f"{paths.target}/changes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        run = f"b{batch_id:012d}"
        if table.committed(run):
            return
        fresh = table.stage(_latest(_batch_readings(batch, values, as_of).join(lv, "series_id"), "unid"), f"{run}-new")
        before = table.read().join(fresh.select("unid"), "unid", "left_semi")
        rows = _latest(fresh.unionByName(before.select(*fresh.columns)), "unid").join(levels, "unid", "left").select(
            "unid", "last_time", "obs_id", "valor",
            alert_code(F.col("valor"), F.col("nivel_de_evacuacion"), F.col("nivel_de_alerta"),
                       F.col("nivel_de_aguas_bajas"), F.col("n_rows").isNotNull()).alias("est"),
            _bucket("unid").alias("bucket"))
        rows = table.stage(rows, f"{run}-in")
        before = table.read().select("unid", F.col("est").alias("previous_est"))
        changed = (rows.join(before, "unid", "left")
                   .filter(F.col("previous_est").isNull() | (F.col("previous_est") != F.col("est")))
                   .select("unid", "last_time", "valor", "previous_est", "est", F.lit(batch_id).cast("long").alias("batch")))
        changed.write.mode("overwrite").parquet(f"{changes_root}/batch={batch_id}")
        table.upsert(rows, ["unid"], run)

    return _run(observation_stream(spark, paths, files_per_batch).writeStream.foreachBatch(upsert), paths, available_now)


def read_alert_states(spark: SparkSession, target: str) -> DataFrame:
    return KeyedRunTable(spark, f"{target}/state", STATE_SCHEMA, "bucket").read().drop("bucket", "obs_id")


# ---------------------------------------------------------------------------
# Daily series statistics
# ---------------------------------------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("n", T.LongType()),
    T.StructField("min", T.FloatType()), T.StructField("max", T.FloatType()),
    T.StructField("sum", T.DoubleType()), T.StructField("first_time", T.TimestampType()),
    T.StructField("last_time", T.TimestampType())])

READINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("series_id", T.LongType()), T.StructField("timestart", T.TimestampType()),
    T.StructField("valor", T.FloatType()), T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])


def daily_stats_stream(spark: SparkSession, paths: StreamPaths, values: DataFrame, as_of: datetime,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Maintain per (series, UTC day) statistics of clean readings, however late they arrive.

    Each batch adds its readings to `<target>/readings/day=<day>/batch=<id>`, without those that the days already hold, and
    then counts what it added into the statistics of those days. So a row counts once, no matter how far other series are
    ahead of its own, and the query keeps no state.
    """
    table = KeyedRunTable(spark, f"{paths.target}/stats", DAILY_SCHEMA, "day")
    folder = f"{paths.target}/readings"

    def readings(days: list) -> DataFrame | None:
        """Readings of the given days; None before the first batch."""
        try:
            rows = spark.read.schema(READINGS_SCHEMA).parquet(folder)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return rows.filter(F.col("day").isin(days))

    def add(batch: DataFrame, batch_id: int) -> None:
        run = f"b{batch_id:012d}"
        known = batch.filter(F.col("timestart") <= ts_lit(as_of)).withColumn("day", F.to_date("timestart"))
        # One row a day tells which days and which ids the batch spans.
        spans = table.stage(known.groupBy("day").agg(F.array(F.min("id"), F.max("id")).alias("ids")), f"{run}-in")
        days = [r["day"] for r in spans.select("day").collect()]
        if not days:
            return
        v = values_in_id_range(values, spans.select(F.explode("ids").alias("id"))).filter(is_clean(F.col("valor")))
        rows = known.dropDuplicates(["id"]).join(v, F.col("id") == v["obs_id"])
        held = readings(days)
        if held is not None:
            rows = rows.join(held.filter(F.col("batch") < batch_id).select("day", "id"), ["day", "id"], "left_anti")
        (rows.withColumn("batch", F.lit(batch_id).cast("long")).select(*READINGS_SCHEMA.fieldNames())
         .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(folder))

        # Every new reading as the statistics of one reading, to be merged with those that its day has.
        added = readings(days).filter((F.col("batch") == batch_id) & F.col("series_id").isNotNull()).select(
            "series_id", "day", F.lit(1).cast("long").alias("n"), F.col("valor").alias("min"), F.col("valor").alias("max"),
            F.col("valor").cast("double").alias("sum"), F.col("timestart").alias("first_time"), F.col("timestart").alias("last_time"))
        stats = added.unionByName(table.read().filter(F.col("day").isin(days))).groupBy("series_id", "day").agg(
            F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"), F.sum("sum").alias("sum"),
            F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
        table.upsert(stats.select(*DAILY_SCHEMA.fieldNames()), ["series_id", "day"], run)

    return _run(observation_stream(spark, paths, files_per_batch).writeStream.foreachBatch(add), paths, available_now)


def read_daily_stats(spark: SparkSession, target: str) -> DataFrame:
    t = KeyedRunTable(spark, f"{target}/stats", DAILY_SCHEMA, "day").read()
    return t.select("series_id", "day", "n", "min", "max", (F.col("sum") / F.col("n")).alias("mean"),
                    "first_time", "last_time")
