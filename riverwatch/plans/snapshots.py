"""Stored histories: condition report snapshots per reference time and the threshold table refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverwatch.functions.values import ts_lit
from riverwatch.operators.percentiles import refresh_reference
from riverwatch.streaming.sinks import KeyedRunTable

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampType()), T.StructField("tabla", T.StringType()),
    T.StructField("unid", T.LongType()), T.StructField("series_id", T.LongType()),
    T.StructField("valor", T.FloatType()), T.StructField("valor_precedente", T.DecimalType(38, 2)),
    T.StructField("tendencia", T.StringType()), T.StructField("percentil", T.IntegerType()),
    T.StructField("condicion", T.StringType())])

REF_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("percentil", T.IntegerType()),
    T.StructField("valor", T.DoubleType()), T.StructField("source", T.StringType()),
    T.StructField("bucket", T.IntegerType())])
REF_BUCKETS = 64


class ConditionHistory:
    """Condition report rows stored under their reference time; a re-run replaces its own rows atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedRunTable(spark, root, SNAPSHOT_SCHEMA, "as_of")

    def store(self, report: DataFrame, as_of: datetime, run: str) -> bool:
        rows = report.select(ts_lit(as_of).alias("as_of"), "tabla", "unid", "series_id", "valor",
                             "valor_precedente", "tendencia", "percentil", "condicion")
        touched = report.sparkSession.range(1).select(ts_lit(as_of).alias("as_of"))
        return self.table.commit(rows, run, touched_keys=touched)

    def read(self) -> DataFrame:
        return self.table.read()


class ThresholdTable:
    """The threshold table; recomputed series are replaced whole in one atomic commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedRunTable(spark, root, REF_SCHEMA, "bucket")

    @staticmethod
    def _bucketed(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64("series_id"), F.lit(REF_BUCKETS)).cast("int"))

    def initialise(self, ref: DataFrame, run: str) -> bool:
        rows = ref.select("series_id", "percentil", "valor", F.lit("kept").alias("source"))
        return self.table.commit(self._bucketed(rows), run)

    def refresh(self, new: DataFrame, run: str) -> bool:
        """Replace the rows of every series in `new`, rewriting only the buckets it touches."""
        old = self.table.read()
        touched = self._bucketed(new.select("series_id").distinct()).select("bucket").distinct()
        old_touched = old.join(touched, "bucket", "left_semi")
        merged = self._bucketed(refresh_reference(old_touched, new))
        return self.table.commit(merged, run, touched_keys=touched)

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")
