"""Explicit schemas of the gauge tables (never inferred)."""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
LINE = T.ArrayType(T.ArrayType(T.DoubleType()))
MULTI_LINE = T.ArrayType(LINE)

TABLES: dict[str, T.StructType] = {
    "redes": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("tabla_id", T.StringType())]),
    "var_nombres": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("nombre", T.StringType())]),
    "areas_pluvio": T.StructType([
        T.StructField("unid", T.LongType()), T.StructField("nombre", T.StringType())]),
    "estaciones": T.StructType([
        T.StructField("unid", T.LongType()), T.StructField("tabla", T.StringType()),
        T.StructField("tipo", T.StringType()), T.StructField("nombre", T.StringType()),
        T.StructField("rio", T.StringType()), T.StructField("cero_ign", T.FloatType()),
        T.StructField("geom", POINT)]),
    "series": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("estacion_id", T.LongType()),
        T.StructField("var_id", T.LongType()), T.StructField("proc_id", T.LongType()),
        T.StructField("unit_id", T.LongType())]),
    "observaciones": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("series_id", T.LongType()),
        T.StructField("timestart", T.TimestampType()), T.StructField("timeend", T.TimestampType())]),
    "valores_num": T.StructType([
        T.StructField("obs_id", T.LongType()), T.StructField("valor", T.FloatType())]),
    # Log of received observation rows, in order of arrival.
    "recepciones": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("obs_id", T.LongType()),
        T.StructField("recibido", T.TimestampType())]),
    "series_percentiles_ref": T.StructType([
        T.StructField("series_id", T.LongType()), T.StructField("percentil", T.IntegerType()),
        T.StructField("valor", T.DoubleType())]),
    "alturas_alerta": T.StructType([
        T.StructField("unid", T.LongType()), T.StructField("estado", T.StringType()),
        T.StructField("valor", T.DoubleType())]),
    # Reach table: unid NOT NULL and unique, foreign keys to stations and catchment areas.
    "tramos": T.StructType([
        T.StructField("unid", T.LongType()), T.StructField("nombre", T.StringType()),
        T.StructField("out_id", T.LongType()), T.StructField("in_id", T.LongType()),
        T.StructField("area_id", T.LongType()), T.StructField("longitud", T.FloatType()),
        T.StructField("geom", LINE), T.StructField("rio", T.StringType())]),
    "tramos_import": T.StructType([
        T.StructField("estacion_id", T.LongType()), T.StructField("tramos", T.StringType()),
        T.StructField("geom_type", T.StringType()), T.StructField("geom", MULTI_LINE)]),
    "mapa_features": T.StructType([
        T.StructField("pos", T.LongType()), T.StructField("feature", T.StringType())]),
}

REACH_COLUMNS = [f.name for f in TABLES["tramos"].fields]
