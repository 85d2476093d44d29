"""Streaming jobs resume after a stop without losing or doubling rows, and end equal to the batch jobs."""

import os
import random
import tempfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riverwatch import jobs
from riverwatch.schemas import TABLES
from riverwatch.sources.tables import Tables
from riverwatch.streaming import loads as ST
from riverwatch.streaming.notices import log_alert_notices
from riverwatch.streaming.sinks import KeyedRunTable
from tests.conftest import data_dir

AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)


def _split(tables_dir, parts, shuffle, seed=5):
    """Observation files cut into `parts` pieces (ordered by id, or shuffled), returned as a list of tables."""
    t = pq.read_table(os.path.join(tables_dir, "observaciones.parquet")).sort_by("id")
    idx = list(range(t.num_rows))
    if shuffle:
        random.Random(seed).shuffle(idx)
    size = -(-t.num_rows // parts)
    return [t.take(sorted(idx[i:i + size]) if not shuffle else idx[i:i + size]) for i in range(0, t.num_rows, size)]


def _paths(label):
    work = tempfile.mkdtemp(prefix=f"stream-{label}-")
    src = os.path.join(work, "source")
    os.makedirs(src)
    return ST.StreamPaths(source=src, checkpoint=os.path.join(work, "checkpoint"), target=os.path.join(work, "table"))


def _drop(paths, pieces, first, last):
    for i in range(first, last):
        pq.write_table(pieces[i], os.path.join(paths.source, f"part-{i:04d}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def tables_dir():
    return data_dir("sf0.01")


def test_clean_load_survives_restart(spark, tables_dir):
    t = Tables(spark, tables_dir)
    pieces = _split(tables_dir, 6, shuffle=True)
    paths = _paths("load")
    _drop(paths, pieces, 0, 3)
    ST.load_observations_stream(spark, paths, t.valores_num, t.series, AS_OF, files_per_batch=1)
    _drop(paths, pieces, 3, 6)
    # A repeated file (same ids again) must change nothing.
    pq.write_table(pieces[0], os.path.join(paths.source, "part-repeat.parquet"))
    ST.load_observations_stream(spark, paths, t.valores_num, t.series, AS_OF, files_per_batch=2)
    cols = ["obs_id", "series_id", "timestart", "timeend"]
    streamed = ST.loaded_clean(spark, paths.target)
    assert streamed.count() == streamed.select("obs_id").distinct().count()
    assert _rows(streamed, cols) == _rows(jobs.observations_load(spark, tables_dir), cols)



@pytest.mark.parametrize("block", [ST.ID_BLOCK, 1000])
def test_clean_load_batch_rerun_after_crash_is_not_doubled(spark, tables_dir, monkeypatch, block):
    # Small id blocks spread every batch over many block folders.
    monkeypatch.setattr(ST, "ID_BLOCK", block)
    t = Tables(spark, tables_dir)
    pieces = _split(tables_dir, 4, shuffle=True, seed=9)
    paths = _paths("rerun")
    _drop(paths, pieces, 0, 3)
    # The third file repeats ids of the first: the repeats must be dropped against earlier batches.
    pq.write_table(pieces[0].slice(0, 50), os.path.join(paths.source, "part-0002b.parquet"))
    ST.load_observations_stream(spark, paths, t.valores_num, t.series, AS_OF, files_per_batch=1)
    before = _rows(ST.read_loaded(spark, paths.target), ["obs_id", "reason"])
    # Forget that the last batch finished, as after a crash between the sink write and the query's commit.
    commits = os.path.join(paths.checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    ST.load_observations_stream(spark, paths, t.valores_num, t.series, AS_OF, files_per_batch=1)
    after = _rows(ST.read_loaded(spark, paths.target), ["obs_id", "reason"])
    assert after == before and len({r[0] for r in after}) == len(after)


def test_latest_value_survives_restart(spark, tables_dir):
    t = Tables(spark, tables_dir)
    pieces = _split(tables_dir, 5, shuffle=True)
    paths = _paths("latest")
    _drop(paths, pieces, 0, 2)
    ST.latest_value_stream(spark, paths, t.valores_num, AS_OF, files_per_batch=1)
    _drop(paths, pieces, 2, 5)
    ST.latest_value_stream(spark, paths, t.valores_num, AS_OF, files_per_batch=1)
    got = _rows(ST.read_latest_values(spark, paths.target), ["series_id", "last_time", "obs_id"])
    o, v = t.observaciones, t.valores_num
    valid = (o.filter(F.col("timestart") <= F.lit("2026-12-01 00:00:00").cast("timestamp"))
             .join(v.filter(F.col("valor").isNotNull() & ~F.isnan("valor")), o["id"] == v["obs_id"]))
    want = valid.groupBy("series_id").agg(F.max(F.struct("timestart", "id")).alias("m")).select(
        "series_id", F.col("m")["timestart"].alias("last_time"), F.col("m")["id"].alias("obs_id"))
    assert got == _rows(want, ["series_id", "last_time", "obs_id"])


@pytest.mark.parametrize("shuffle", [False, True])
def test_daily_stats_stream_equals_batch_however_late_rows_are(spark, tables_dir, shuffle):
    t = Tables(spark, tables_dir)
    pieces = _split(tables_dir, 4, shuffle=shuffle)
    paths = _paths("daily")
    _drop(paths, pieces, 0, 2)
    ST.daily_stats_stream(spark, paths, t.valores_num, AS_OF, files_per_batch=1)
    _drop(paths, pieces, 2, 4)
    ST.daily_stats_stream(spark, paths, t.valores_num, AS_OF, files_per_batch=1)
    cols = ["series_id", "day", "n", "min", "max", "first_time", "last_time"]
    assert _rows(ST.read_daily_stats(spark, paths.target), cols) == _rows(jobs.daily_series_stats(spark, tables_dir), cols)


def test_daily_stats_stream_adds_each_batch_to_the_days_it_touches(spark):
    """Made-up readings: repeats within and across batches, missing series and instants, and batches without clean readings."""
    at = lambda hour: datetime(2026, 11, 1, hour, tzinfo=timezone.utc)
    values = spark.createDataFrame(
        [(1, 1.0), (2, 9.0), (3, 9.0), (4, float("nan")), (5, 4.0), (6, -2.0), (7, None), (8, 7.0)], TABLES["valores_num"])
    batches = [[(4, 1, at(1), None), (7, 1, at(1), None)],                                   # nothing clean
               [(1, 1, at(5), None)] * 2 + [(2, None, at(6), None), (3, 1, None, None), (8, 2, at(7), None)],
               [(3, 1, None, None)],                                                         # no day
               [(1, 1, at(5), None), (5, 1, at(9), None), (6, 1, at(2), None)]]              # one repeated, one late
    paths = _paths("days")
    for k, rows in enumerate(batches):
        pq.write_table(spark.createDataFrame(rows, TABLES["observaciones"]).toArrow(), os.path.join(paths.source, f"{k}.parquet"))
        ST.daily_stats_stream(spark, paths, values, AS_OF, files_per_batch=1)
    stats = ST.read_daily_stats(spark, paths.target).withColumns({c: F.hour(c) for c in ("first_time", "last_time")})
    assert _rows(stats.drop("day"), stats.drop("day").columns) == [(1, 3, -2.0, 4.0, 1.0, 2, 9), (2, 1, 7.0, 7.0, 7.0, 7, 7)]


def test_daily_stats_count_a_batch_once_however_often_it_runs(spark, monkeypatch):
    """Made-up readings of one day; the second batch stops before its statistics are stored, and later runs once more."""
    at = lambda hour: datetime(2026, 11, 1, hour, tzinfo=timezone.utc)
    values = spark.createDataFrame([(k, float(k)) for k in range(6)], TABLES["valores_num"])
    paths = _paths("again")

    def arrive(name, ids):
        rows = spark.createDataFrame([(k, 1, at(k), None) for k in ids], TABLES["observaciones"])
        pq.write_table(rows.toArrow(), os.path.join(paths.source, name))

    def run():
        ST.daily_stats_stream(spark, paths, values, AS_OF)
        return _rows(ST.read_daily_stats(spark, paths.target), ["series_id", "n", "min", "max", "mean"])

    def fail(*_):
        raise RuntimeError("stopped")

    arrive("0.parquet", [1, 2])
    assert run() == [(1, 2, 1.0, 2.0, 1.5)]
    arrive("1.parquet", [2, 3, 4, 5])
    with monkeypatch.context() as stop, pytest.raises(Exception, match="stopped"):
        stop.setattr(KeyedRunTable, "commit", fail)
        run()
    assert run() == [(1, 5, 1.0, 5.0, 3.0)]
    for name in ("1", ".1.crc"):  # as if the stream had stopped right after storing the statistics
        if os.path.exists(file := os.path.join(paths.checkpoint, "commits", name)):
            os.remove(file)
    assert run() == [(1, 5, 1.0, 5.0, 3.0)]


def test_daily_stats_stream_does_not_copy_its_input(spark, tables_dir):
    """Readings are written once, under their days; only one row a day is staged before."""
    paths = _paths("once")
    _drop(paths, _split(tables_dir, 1, shuffle=False), 0, 1)
    ST.daily_stats_stream(spark, paths, Tables(spark, tables_dir).valores_num, AS_OF)
    staged = spark.read.parquet(f"{paths.target}/stats/staging/run=b000000000000-in")
    assert staged.count() == staged.select("day").distinct().count() > 0


def test_alert_state_stream_logs_changes(spark, tables_dir):
    t = Tables(spark, tables_dir)
    pieces = _split(tables_dir, 3, shuffle=False)
    paths = _paths("alert")
    _drop(paths, pieces, 0, 3)
    ST.alert_state_stream(spark, paths, t.valores_num, t.series, t.alturas_alerta, AS_OF, files_per_batch=1)
    state = ST.read_alert_states(spark, paths.target)
    assert state.count() == state.select("unid").distinct().count() > 0
    changes = spark.read.parquet(os.path.join(paths.target, "changes"))
    # Every station's first appearance is a change; the final state of each station is its last change.
    last = changes.groupBy("unid").agg(F.max(F.struct("batch", "est")).alias("m")).select("unid", F.col("m")["est"].alias("est"))
    assert _rows(last, ["unid", "est"]) == _rows(state, ["unid", "est"])


def test_run_log_commit_is_idempotent(spark, tmp_path):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                           T.StructField("bucket", T.IntegerType())])
    table = KeyedRunTable(spark, str(tmp_path / "t"), schema, "bucket")
    rows = spark.createDataFrame([(1, "a", 0), (2, "b", 1)], schema)
    assert table.upsert(rows, ["k"], "b1") is True
    assert table.upsert(rows, ["k"], "b1") is False
    table.upsert(spark.createDataFrame([(2, "c", 1)], schema), ["k"], "b2")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", 0), (2, "c", 1)]


def test_run_log_compaction_keeps_the_table_and_retries_idempotent(spark, tmp_path):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType()),
                           T.StructField("bucket", T.IntegerType())])
    table = KeyedRunTable(spark, str(tmp_path / "t"), schema, "bucket", compact_every=2)
    want = {}
    for i in range(7):
        rows = [(k, i, k % 3) for k in range(i, i + 4)]
        table.upsert(spark.createDataFrame(rows, schema), ["k"], f"b{i}")
        want.update({k: (k, v, b) for k, v, b in rows})
    assert table.generation() == 3
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(want.values())
    # The last batch, retried after the compaction that followed its commit, is recognised as committed.
    assert table.upsert(spark.createDataFrame([(0, 99, 0)], schema), ["k"], "b6") is False
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(want.values())


def test_notices_do_not_depend_on_batches_or_restarts(spark, tables_dir, tmp_path):
    """The reception log in several files, read one a batch with a stop in between, against one batch."""
    t = Tables(spark, tables_dir)
    receptions = pq.read_table(os.path.join(tables_dir, "recepciones.parquet")).sort_by([("recibido", "ascending"), ("id", "ascending")])
    source = tmp_path / "receptions"
    source.mkdir()
    size = -(-receptions.num_rows // 5)  # which parts readings of one instant
    where = (str(source), str(tmp_path / "checkpoint"), str(tmp_path / "log"))
    for first, last in ((0, 2), (2, 5)):
        for k in range(first, last):
            pq.write_table(receptions.slice(k * size, size), source / f"part-{k}.parquet")
            os.utime(source / f"part-{k}.parquet", (1_700_000_000 + 10 * k,) * 2)
        out = log_alert_notices(t, *where, files_per_batch=1, close=last == 5)
    whole = jobs.alert_notices_stream(spark, tables_dir)
    assert _rows(out, whole.columns) == _rows(whole, whole.columns) != []


def test_notices_count_a_reading_at_its_first_arrival(spark, tmp_path):
    """Made-up readings of one station: late, repeated, stamped ahead of their arrival, without value or instant."""
    at = lambda hour: datetime(2026, 11, 1, hour, tzinfo=timezone.utc)
    readings = {1: (1, 1.0), 2: (3, 9.0), 3: (4, 6.0), 4: (0, 9.0), 5: (6, 2.0), 6: (6, float("nan")), 7: (None, 9.0), 8: (7, 2.5)}
    tables = {"observaciones": [(k, 1, None if hour is None else at(hour), None) for k, (hour, _) in readings.items()] * 2,
              "valores_num": [(k, valor) for k, (_, valor) in readings.items()],
              "series": [(1, 7, 2, 1, 11)], "alturas_alerta": [(7, "a", 5.0)]}
    t = Tables.of(spark, **{name: spark.createDataFrame(rows, TABLES[name]) for name, rows in tables.items()})
    # Reading 2 comes an hour too early, and again when its time has passed; the load of 5 o'clock is parted.
    received = [[(1, 2), (2, 2), (3, 4), (3, 5)], [(2, 5), (4, 5), (7, 5), (5, 6), (6, 6), (5, None), (8, 7)]]
    (tmp_path / "receptions").mkdir()
    for k, rows in enumerate(received):
        rows = [(10 * k + i, obs, None if hour is None else at(hour)) for i, (obs, hour) in enumerate(rows)]
        path = tmp_path / "receptions" / f"part-{k}.parquet"
        pq.write_table(spark.createDataFrame(rows, TABLES["recepciones"]).toArrow(), path)
        os.utime(path, (1_700_000_000 + 10 * k,) * 2)
    where = (str(tmp_path / "receptions"), str(tmp_path / "checkpoint"), str(tmp_path / "log"))
    notices = log_alert_notices(t, *where, files_per_batch=1, close=True)
    notices = notices.select(F.hour("recibido").alias("hour"), "est", F.coalesce("prev_est", F.lit("-")).alias("prev_est"), "valor")
    assert _rows(notices, notices.columns) == [(2, "n", "-", 1.0), (4, "a", "n", 6.0), (6, "n", "a", 2.0)]
    # An instant that changed nothing isn't kept, unless it is the station's last.
    steps = spark.read.parquet(str(tmp_path / "log/state/batch=1/steps"))
    assert steps.where("next is not null and est <=> prev_est").count() == 0 < steps.count()


@pytest.mark.parametrize("files", [0, 3])
def test_streams_read_a_table_in_one_file_or_a_folder(spark, tmp_path, files):
    """Made-up readings, written as a single file (0) or as a folder of several."""
    at = datetime(2026, 11, 1, tzinfo=timezone.utc)
    tables = {"observaciones": [(k, 1, at, at) for k in range(30)], "valores_num": [(k, float(k)) for k in range(30)],
              "series": [(1, 7, 2, 1, 11)]}
    for name, rows in tables.items():
        path, table = tmp_path / f"{name}.parquet", spark.createDataFrame(rows, TABLES[name])
        if files:
            table.repartition(files).write.parquet(str(path))
        else:
            pq.write_table(table.toArrow(), path)
    loaded = jobs.observations_stream_load(spark, str(tmp_path))
    assert _rows(loaded, ["obs_id", "valor"]) == [(k, float(k)) for k in range(30)]
    assert [r["obs_id"] for r in jobs.latest_value_stream(spark, str(tmp_path)).collect()] == [29]
    assert [r["n"] for r in jobs.daily_stats_stream(spark, str(tmp_path)).collect()] == [30]
