"""Reporting delays of made-up observations, some repeated, unlogged or received twice."""

from datetime import datetime, timedelta, timezone

from riverwatch.operators import arrivals
from riverwatch.schemas import TABLES


def test_delays_are_brought_together_in_bounded_tasks(spark, monkeypatch):
    at = datetime(2026, 11, 1, tzinfo=timezone.utc)
    frame = lambda name, rows: spark.createDataFrame(rows, TABLES[name])
    obs = [(k, 1 + k % 2, at, at) for k in range(100)]
    # Series 1 has the even ids: those below 80 arrive after as many hours, and once more later.
    receptions = [(n, k, at + timedelta(hours=k + late)) for n, (k, late) in enumerate((k, late) for k in range(0, 80, 2) for late in (5, 0))]
    tables = (frame("redes", [(1, "a"), (2, "b"), (3, "a")]),
              spark.createDataFrame([(7, "a"), (8, "b")], "unid long, tabla string"),
              frame("series", [(1, 7, 2, 1, 11), (2, 8, 2, 1, 11)]), frame("observaciones", obs + obs[:10]), frame("recepciones", receptions))
    plans = []
    monkeypatch.setattr(arrivals, "TASK_ROWS", 10)
    monkeypatch.setattr(arrivals, "stored", lambda df: plans.append(df._jdf.queryExecution().toString()) or df)
    found = {tuple(r) for r in arrivals.reporting_delay(*tables).collect()}
    assert found == {(1, "a", 50, 10, 38.0, 74.0, 27), (3, "a", 50, 10, 38.0, 74.0, 27), (2, "b", 50, 50, None, None, 0)}
    # 110 observations and 80 receptions, 10 a task.
    assert ", 20), REPARTITION_BY_NUM" in plans[0]
