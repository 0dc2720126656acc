"""Trailing windows of made-up client rows, and household scores built on them."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from compare import assert_same_rows, spark_rows
from conftest import data_dir

from wifiq.operators import household as hh
from wifiq.operators import profiles as pr
from wifiq.operators import windows
from wifiq.plans import scores
from wifiq.sources import tables as tb

HOUR = dt.timedelta(hours=1)


def test_windows_skip_nulls_and_take_the_latest_labels():
    rows = [(0, 2, 0, None, "a", "z"), (1, 3, 1, 5.0, "a", "y"), (1, 3, 1, float("nan"), "a", "x"), (9, 9, 9, 7.0, None, None)]
    fields = "_a", "_b", "_time", "v", "tag", "label"
    lists = [[dict(zip(fields, r, strict=True), client_type="c") for r in some] for some in (rows, rows[:1])]
    batch = pa.RecordBatch.from_pydict({"key": ["k", None], "_start": [0, 2], "_rows": lists})
    names = ["key", "run", "rows", "middle", "total", "tag", "found"]
    found, = windows.summaries([batch], names, 10, {"middle": "v"}, {"total": "v"}, ["tag"], {"found": "label"})
    rows = [tuple(r[c] for c in names if c != "total") for r in found.to_pylist()]
    assert rows == [
        ("k", 0, 1, None, "a", "z"), ("k", 1, 3, 5.0, "a", "x"), ("k", 2, 3, 5.0, "a", "x"), ("k", 3, 2, 5.0, "a", "x"),
        ("k", 9, 1, 7.0, None, None), (None, 2, 1, None, "a", "z")]
    assert found.column("total").is_null().to_pylist() == [True, False, False, False, False, True]


def test_profiles_of_many_runs_travel_once_to_their_household(spark):
    history = tb.client_hour_history(spark, data_dir("odd"))
    first = scores.DEFAULT_T
    profiles = pr.sliding_profiles(history, first, first + 3 * HOUR).localCheckpoint()
    at_once = hh.score_detail_of_runs(profiles, ["run_hour"])
    joined = hh.contributions(profiles, ["run_hour"])
    assert joined.count() > 0
    assert_same_rows(at_once.select(joined.columns), spark_rows(joined))
    assert at_once._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
