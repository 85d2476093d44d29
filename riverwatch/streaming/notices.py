"""Log of alert notices: every change of a station's alert state, in the order in which readings were received.

The log is what the duty office saw: late readings count from the moment of their arrival. Each micro-batch reads the state
that the one before it left (one row a station), and writes its notices and the new state into folders of its own number.
A batch that is run again after a failure starts from the same state and replaces the same folders, so every notice is
logged exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverwatch.functions.classes import alert_code
from riverwatch.functions.values import is_valid
from riverwatch.operators.alerts import alert_levels
from riverwatch.operators.history import level_series_ids
from riverwatch.schemas import TABLES
from riverwatch.sources.tables import Tables

NOTICES = "unid long, recibido timestamp, est string, prev_est string, timestart timestamp, valor float"
_READING = "struct<timestart: timestamp, obs_id: long, valor: float>"
# The station's latest reading and its state; `refused` are ids of readings stamped later than their arrival.
_STATE = f"unid long, reading {_READING}, est string"
_WAITING = "obs_id long, recibido timestamp"
_REFUSED = "obs_id long"


def _saved(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of an earlier batch; empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


class NoticeLog:
    """Turns receptions into notices under `target`. Receptions must come in order of `recibido`, in any batches."""

    def __init__(self, tables: Tables, target: str):
        self.spark, self.tables, self.target = tables.spark, tables, target
        self.stations = level_series_ids(tables.series)
        self.levels = alert_levels(tables.alturas_alerta)

    def _readings(self, arrived: DataFrame, low: int | None, high: int | None) -> DataFrame:
        """Level readings of the observations that arrived: unid, obs_id, recibido, timestart, valor.

        Only the part of the tables from id `low` to `high`, the batch's range, is read.
        """
        if low is None:
            low, high = 0, -1
        obs = self.tables.observaciones.where(F.col("id").between(low, high)).join(self.stations, "series_id").select(
            F.col("id").alias("obs_id"), "unid", "timestart").dropDuplicates(["obs_id"])
        values = self.tables.valores_num.where(F.col("obs_id").between(low, high) & is_valid(F.col("valor")))
        return arrived.join(obs, "obs_id").join(values, "obs_id").select("unid", "obs_id", "recibido", "timestart", "valor")

    def _est(self, valor: Column) -> Column:
        return alert_code(valor, F.col("nivel_de_evacuacion"), F.col("nivel_de_alerta"), F.col("nivel_de_aguas_bajas"),
                          F.col("n_rows").isNotNull())

    def add(self, received: DataFrame, batch: int, close: bool = False) -> None:
        """Log the notices of one batch.

        Readings of one load share an instant and count together. So those of the newest instant wait for the next batch,
        which may bring more of them, unless `close` tells that none will follow.
        """
        before, own = f"{self.target}/state/batch={batch - 1}", f"{self.target}/state/batch={batch}"
        write = lambda df, path: df.write.mode("overwrite").parquet(path)
        received = received.select("obs_id", "recibido").unionByName(_saved(self.spark, f"{before}/waiting", _WAITING))
        newest, low, high = received.agg(F.unix_micros(F.max("recibido")), F.min("obs_id"), F.max("obs_id")).first()
        waits = F.lit(False) if close else F.col("recibido") == F.timestamp_micros(F.lit(newest).cast("long"))
        write(received.where(waits), f"{own}/waiting")

        # An observation arrives when it is first received.
        arrived = received.where(~waits).groupBy("obs_id").agg(F.min("recibido").alias("recibido"))
        refused = _saved(self.spark, f"{before}/refused", _REFUSED)
        readings = self._readings(arrived, low, high).join(refused, "obs_id", "left_anti").withColumn(
            "early", F.col("timestart") > F.col("recibido"))
        write(readings, f"{own}/readings")
        readings = self.spark.read.schema(readings.schema).parquet(f"{own}/readings")
        write(refused.union(readings.where("early").select("obs_id")), f"{own}/refused")

        # One row for each station and instant, after one with what the station had before.
        state = _saved(self.spark, f"{before}/stations", _STATE)
        instants = readings.where("not early").groupBy("unid", "recibido").agg(
            F.max(F.struct("timestart", "obs_id", "valor")).alias("reading"))
        rows = instants.unionByName(state.select("unid", F.lit(None).cast("timestamp").alias("recibido"), "reading"))
        order = Window.partitionBy("unid").orderBy(F.col("recibido").asc_nulls_first())
        rows = rows.withColumn("reading", F.max("reading").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        rows = rows.join(self.levels, "unid", "left").select("unid", "recibido", "reading", self._est(F.col("reading.valor")).alias("est"))
        rows = rows.withColumns({"prev_est": F.lag("est").over(order), "next": F.lead("est").over(order)})
        changed = "recibido is not null and not (est <=> prev_est)"
        write(rows.where(f"next is null or ({changed})"), f"{own}/steps")
        rows = self.spark.read.schema(rows.schema).parquet(f"{own}/steps")
        write(rows.where("next is null").select("unid", "reading", "est"), f"{own}/stations")
        notices = rows.where(changed).select("unid", "recibido", "est", "prev_est", "reading.timestart", "reading.valor")
        write(notices, f"{self.target}/notices/batch={batch}")
        write(self.spark.range(batch, batch + 1), f"{self.target}/batches/nr={batch}")

    def read(self) -> DataFrame:
        return _saved(self.spark, f"{self.target}/notices", NOTICES).drop("batch")


def log_alert_notices(tables: Tables, source: str, checkpoint: str, target: str, files_per_batch: int | None = None,
                      close: bool = False) -> DataFrame:
    """Log the notices of all receptions that arrived under `source` since the last run, and return the whole log.

    `source` is a Parquet table, read file by file in order of arrival. A stopped run goes on at its last unfinished
    batch. With `close`, the newest load is logged too; a stream must not go on after that.
    """
    log = NoticeLog(tables, target)
    stream = tables.spark.readStream.schema(TABLES["recepciones"])
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    # A pattern, so that a table of one file can be read like one in a folder.
    received = stream.parquet(f"{source[:-1]}[{source[-1]}]")
    done = received.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(log.add).start()
    done.awaitTermination()
    if close:
        last = _saved(tables.spark, f"{target}/batches", "id long").agg(F.max("id")).first()[0]
        log.add(tables.spark.createDataFrame([], _WAITING), 0 if last is None else last + 1, close=True)
    return log.read()
