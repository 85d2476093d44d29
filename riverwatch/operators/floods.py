"""Flood events: alert episodes of neighbouring stations that follow each other closely."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverwatch.operators.geometry import jump
from riverwatch.operators.history import alarm_levels
from riverwatch.session import stage

# Episodes with at most this long between them belong together.
PAUSE = "INTERVAL 24 HOURS"


def _spells(episodes: DataFrame, alturas: DataFrame) -> DataFrame:
    """Episodes of each station joined over pauses of up to 24 hours: key (start, unid), first episode, end, n, excess.

    Episodes that start on one day always belong together, so they are added up first. At most one row a day is then
    ordered per station, however often its level crosses the alert level.
    """
    days = episodes.join(alarm_levels(alturas), "unid").groupBy("unid", F.to_date("start_time").alias("day")).agg(
        F.min(F.struct("start_time", "series_id")).alias("first"), F.max("end_time").alias("end"), F.count(F.lit(1)).alias("n"),
        F.max(F.col("peak").cast("double") - F.col("A")).alias("excess"))
    order = Window.partitionBy("unid").orderBy("day")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first.start_time") > reached + F.expr(PAUSE), F.lit(True)).cast("int")
    spells = days.withColumn("new", new).withColumn("nr", F.sum("new").over(order)).groupBy("unid", "nr").agg(
        F.min("first").alias("first"), F.max("end").alias("end"), F.sum("n").alias("n"), F.max("excess").alias("excess"))
    return spells.select(F.struct(F.col("first.start_time").alias("start"), "unid").alias("spell"), "unid", "first", "end", "n", "excess")


def _touching(spells: DataFrame, reaches: DataFrame) -> DataFrame:
    """Pairs (spell, other) that connect all touching spells of linked stations.

    Along each link, a spell needs a pair only with the one before it that lasts longest: all others it touches are
    connected with that one too. So there are no more pairs than spells at the link's two ends.
    """
    links = reaches.where("unid != out_id").select(
        F.least("unid", "out_id").alias("one"), F.greatest("unid", "out_id").alias("two")).distinct()
    ends = links.select("one", "two", F.explode(F.array("one", "two")).alias("unid"))
    before = Window.partitionBy("one", "two").orderBy("spell").rowsBetween(Window.unboundedPreceding, -1)
    rows = ends.join(spells.select("unid", "spell", "end"), "unid").withColumn("longest", F.max(F.struct("end", "spell")).over(before))
    return rows.where(F.col("spell.start") <= F.col("longest.end") + F.expr(PAUSE)).select("spell", F.col("longest.spell").alias("other")).distinct()


def _events(pairs: DataFrame) -> DataFrame:
    """(spell, event): the event of every spell that has a pair, named by one of its spells.

    Every spell points to the earliest one it is paired with, if that is earlier than itself, and each chain of pointers
    becomes one spell. This goes on with the pairs between different chains until none is left.
    """
    pairs = stage(pairs)
    found = stage(pairs.select("spell").union(pairs.select("other")).distinct().withColumn("event", F.col("spell")))
    while not pairs.isEmpty():
        around = pairs.union(pairs.select("other", "spell")).groupBy("spell").agg(F.min("other").alias("least"))
        links = stage(around.select(F.col("spell").alias("unid"), F.when(F.col("least") < F.col("spell"), F.col("least")).alias("nxt")))
        ends, _ = jump(links, math.ceil(math.log2(links.count())) + 1, until_stable=False)
        ends = ends.select(F.col("unid").alias("event"), F.col("at").alias("end"))
        found = stage(found.join(ends, "event", "left").select("spell", F.coalesce("end", "event").alias("event")))
        one, two = (ends.select(F.col("event").alias(c), F.col("end").alias(f"{c}_end")) for c in ("spell", "other"))
        pairs = stage(pairs.join(one, "spell").join(two, "other").where("spell_end != other_end").select(
            F.col("spell_end").alias("spell"), F.col("other_end").alias("other")).distinct())
    return found


def flood_events(episodes: DataFrame, alturas: DataFrame, reaches: DataFrame) -> DataFrame:
    """Largest sets of alert episodes connected in time and along the river: when, how many, and where it was worst.

    Episodes belong together when at most 24 hours lie between them and their stations are the same or linked by `out_id`.
    """
    spells = stage(_spells(episodes, alturas))
    rows = spells.join(_events(_touching(spells, reaches)), "spell", "left").withColumn("event", F.coalesce("event", "spell"))
    stations = rows.groupBy("event", "unid").agg(
        F.min("first").alias("first"), F.max("end").alias("end"), F.sum("n").alias("n"), F.max("excess").alias("excess"))
    worst = F.max(F.struct("excess", (-F.col("unid")).alias("minus_unid")))
    events = stations.groupBy("event").agg(F.min("first").alias("first"), F.max("end").alias("end_time"), F.sum("n").alias("n_episodes"),
                                           F.count(F.lit(1)).alias("n_stations"), worst.alias("worst"))
    return events.select(F.col("first.series_id").alias("first_series_id"), F.col("first.start_time").alias("start_time"), "end_time",
                         "n_episodes", "n_stations", F.col("worst.excess").alias("max_excess"),
                         (-F.col("worst.minus_unid")).alias("worst_unid"))
