"""Maps kept as one GeoJSON document, read by many tasks and written back as one file.

A FeatureCollection is a single JSON value, so no task can tell from its own bytes alone where a feature starts. The
document is cut at every `}`. Each piece tells how it changes the reading state (inside a string or not, open objects, open
arrays), and running sums of these changes give the state in which every piece begins, and with it the features' ends.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverwatch.session import stored

_PLACE = ("file", "block", "nr")
_FEATURES_KEY = r'(?<!\\)"features"\s*:\s*\['


class MapDocument(NamedTuple):
    """A FeatureCollection in parts: `features` (pos, feature), and the text around them, cut at every `}`.

    `opening` is the text from the last cut to the array's bracket.
    """

    features: DataFrame
    before: DataFrame
    opening: str
    after: DataFrame


def _state_before(pieces: DataFrame, changes: dict[str, Column]) -> DataFrame:
    """Sum of each change over all pieces before a piece, in the document's order.

    Sums run inside the file's blocks, which many tasks read; only one row a block is ordered over the whole document.
    """
    pieces = pieces.withColumns(changes)
    inside = Window.partitionBy("file", "block").orderBy("nr").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("file", "block").agg(*(F.sum(c).alias(f"all_{c}") for c in changes))
    earlier = Window.partitionBy(F.lit(0)).orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", *(F.coalesce(F.sum(f"all_{c}").over(earlier), F.lit(0)).alias(f"from_{c}") for c in changes))
    sums = {f"{c}_before": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in changes}
    joined = pieces.withColumns(sums).join(blocks, ["file", "block"])
    return joined.withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"from_{c}") for c in changes}).drop(
        *(f"from_{c}" for c in changes))


def _count(text: Column, character: str) -> Column:
    return F.regexp_count(text, F.lit(f"\\{character}"))


def _opens_features(text: Column, depth: Column) -> Column:
    """Whether a piece that starts outside strings, within `depth` objects and arrays, opens the outermost object's `features`."""
    tokens = F.regexp_extract_all(text, F.lit(r'("(?:[^"\\]|\\.)*"|[\[\]{}])'), 1)
    start = F.struct(depth.cast("int").alias("depth"), F.lit("").alias("last"), F.lit(False).alias("found"))

    def step(state: Column, token: Column) -> Column:
        change = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct((state["depth"] + change).alias("depth"), token.alias("last"),
                        (state["found"] | (token == "[") & (state["depth"] == 1) & (state["last"] == '"features"')).alias("found"))

    return F.aggregate(tokens, start, step)["found"]


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """(pos, feature): the features of the GeoJSON document at `path`, as JSON text, and their places from 0.

    Features keep every member, number and character as written. Other members of the collection are passed over. Raises
    ValueError if the document has no array `features`.
    """
    return read_document(spark, path).features


def read_document(spark: SparkSession, path: str) -> MapDocument:
    """The GeoJSON document at `path`, with the other members of the collection. Raises ValueError without `features`."""
    pieces = stored(spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nr"), F.col("value").alias("text")))

    # An escape never reaches past a piece, as \} isn't JSON, so a piece's quotes alone tell how it changes the state.
    parts = F.split(F.regexp_replace("text", r"(?s)\\.", ""), '"')
    pieces = _state_before(pieces, {"quotes": F.size(parts) - 1})
    in_string = F.col("quotes_before") % 2
    outside = F.array_join(F.filter(parts, lambda _, k: (k + in_string) % 2 == 0), " ")
    closes = (F.col("quotes_before") + F.col("quotes")) % 2 == 0
    pieces = pieces.withColumns({"outside": outside, "closes": closes})
    pieces = stored(_state_before(pieces, {
        "objects": _count(F.col("outside"), "{") - F.col("closes").cast("int"),
        "arrays": _count(F.col("outside"), "[") - _count(F.col("outside"), "]")}).drop("outside"))

    place = F.struct(*_PLACE)
    top = (F.col("objects_before") <= 1) & (in_string == 0) & F.col("text").contains('"features"')
    depth = F.col("objects_before") + F.col("arrays_before")
    opening = F.regexp_extract("text", f"(?s)^.*?{_FEATURES_KEY}", 0)
    first, opening = pieces.where(top).where(_opens_features(F.col("text"), depth)).agg(F.min(place), F.min_by(opening, place)).first()
    if first is None:
        raise ValueError(f"{path} is no GeoJSON FeatureCollection: it has no array 'features'")
    start = F.struct(*(F.lit(first[c]).alias(c) for c in _PLACE))
    text = F.when(place == start, F.regexp_replace("text", f"(?s)^.*?{_FEATURES_KEY}", "")).otherwise(F.col("text"))
    within = pieces.where(place >= start).withColumn("text", text)
    # Between two features only the array's end can come instead of a comma.
    between = (place == start) | (F.col("objects_before") == 1) & (F.col("arrays_before") == 1) & (in_string == 0)
    last = within.where(between & F.col("text").rlike(r"^\s*\]")).agg(F.min(place)).first()[0]
    after = within.limit(0)
    if last is not None:
        end = F.struct(*(F.lit(last[c]).alias(c) for c in _PLACE))
        # White space may follow the document.
        within, after = within.where(place < end), within.where((place == end) | (place > end) & (F.col("objects_before") > 0))

    ends = F.col("closes") & (F.col("objects_before") + F.col("objects") == 1) & (F.col("arrays_before") + F.col("arrays") == 1)
    numbered = _state_before(within.select(*_PLACE, "text", ends.alias("end")), {"ends": F.col("end").cast("int")})
    whole = numbered.groupBy(F.col("ends_before").cast("long").alias("pos")).agg(
        F.sort_array(F.collect_list(F.struct(*_PLACE, "text"))).alias("parts"), F.max("end").alias("complete"))
    feature = F.concat(F.array_join(F.transform("parts", lambda part: part["text"]), "}"), F.lit("}"))
    features = whole.where("complete").select("pos", F.regexp_replace(feature, r"^[\s,]+", "").alias("feature"))
    return MapDocument(features, pieces.where(place < start).select(*_PLACE, "text"), opening, after.select(*_PLACE, "text"))


def write_document(document: MapDocument, path: str) -> None:
    """Write the document as one UTF-8 file at `path`, features in ascending `pos`. Nothing may be there yet.

    One task writes the file, row by row. The file appears under its name only once it is complete.
    """
    spark = document.features.sparkSession
    features = document.features.select(
        F.lit(1).alias("part"), F.lit("").alias("file"), F.lit(0).cast("long").alias("block"), F.col("pos").cast("long").alias("nr"),
        F.expr("left(feature, length(feature) - 1)").alias("text"))
    around = [rows.select(F.lit(part).alias("part"), *_PLACE, "text") for part, rows in ((0, document.before), (2, document.after))]
    order = F.struct("part", *_PLACE)
    rows = around[0].union(features).union(around[1])
    first = rows.where("part > 0").agg(F.min(order)).first()[0]
    if first is None or first["part"] == 1 and around[1].isEmpty():
        raise ValueError("the map's array of features has no end")
    is_first = (F.col("part") == first["part"]) & (F.col("nr") == first["nr"]) & (F.col("block") == first["block"]) & (F.col("file") == first["file"])
    text = F.when(is_first, F.concat(F.lit(document.opening), "text")).when(F.col("part") == 1, F.concat(F.lit(","), "text")).otherwise(F.col("text"))

    hadoop = spark._jvm.org.apache.hadoop.fs
    target, folder = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(path)
    (rows.withColumn("text", text).repartition(1).sortWithinPartitions("part", *_PLACE).select("text")
     .write.text(folder.toString(), lineSep="}"))  # every row was cut before a brace
    written = files.globStatus(hadoop.Path(folder, "part-*"))[0].getPath()
    if not files.rename(written, target):
        raise OSError(f"{written} can't be renamed to {path}")
    files.delete(folder, True)
