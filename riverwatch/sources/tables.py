"""Access to the gauge tables stored as Parquet, one dataset per table under a folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riverwatch.schemas import TABLES


class Tables:
    """Lazy readers of the named gauge tables under `root` (`<root>/<name>.parquet`).

    Each read carries the table's explicit schema so that filters and column
    pruning reach the Parquet scan. A `Tables` can also be built from existing
    DataFrames (`Tables.of`), for example tables read over JDBC or made in tests.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not given")
        return f"{self.root}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        schema = TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        self._frames[name] = df
        return df

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.root, frames)

    redes = cached_property(lambda self: self.get("redes"))
    var_nombres = cached_property(lambda self: self.get("var_nombres"))
    areas_pluvio = cached_property(lambda self: self.get("areas_pluvio"))
    estaciones = cached_property(lambda self: self.get("estaciones"))
    series = cached_property(lambda self: self.get("series"))
    observaciones = cached_property(lambda self: self.get("observaciones"))
    recepciones = cached_property(lambda self: self.get("recepciones"))
    valores_num = cached_property(lambda self: self.get("valores_num"))
    series_percentiles_ref = cached_property(lambda self: self.get("series_percentiles_ref"))
    alturas_alerta = cached_property(lambda self: self.get("alturas_alerta"))
    tramos = cached_property(lambda self: self.get("tramos"))
    tramos_import = cached_property(lambda self: self.get("tramos_import"))
    mapa_features = cached_property(lambda self: self.get("mapa_features"))
