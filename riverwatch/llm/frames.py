"""Columns computed from whole Arrow batches beside the untouched rows they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riverwatch.session import new_work_dir


def pack(df: DataFrame) -> DataFrame:
    """The rows as one struct column `row`, so that their names can't clash with computed columns."""
    return df.select(F.struct("*").alias("row"))


def compute(packed: DataFrame, function: Callable[[pa.RecordBatch], list[pa.Array]], fields: str) -> DataFrame:
    """`row` and the columns `fields` (DDL) that `function` returns for each Arrow batch; other columns go."""
    new = StructType.fromDDL(fields)
    names = ["row", *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), *function(batch)], names=names)

    return packed.mapInArrow(run, StructType([StructField("row", packed.schema["row"].dataType), *new.fields]))


def values(batch: pa.RecordBatch, name: str) -> pa.Array:
    """One column of the packed rows."""
    return pc.struct_field(batch.column("row"), name)


def keep(df: DataFrame) -> DataFrame:
    """Write `df` once as compressed Parquet into the shared checkpoint folder and read it from there.

    What follows neither computes the rows again nor depends on the executors that made them.
    """
    path = f"{new_work_dir(df.sparkSession, 'corpus')}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
