"""Profiles cut from shared rows equal those of single runs."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from wifiq.functions.timeutil import hour_literal, instant_range
from wifiq.operators import profiles as pr
from wifiq.sources import tables as tb

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("per_mac", [False, True])
def test_every_run_has_the_profiles_of_its_own_window(spark, monkeypatch, sf, per_mac):
    monkeypatch.setattr(pr, "STRETCH", 7)
    history = tb.client_hour_history(spark, data_dir(sf))
    start, end = instant_range(history, "received_hour")
    first, last = start + 20 * HOUR, start + 50 * HOUR
    sliding = pr.sliding_profiles(history, first, last, per_mac=per_mac).cache()
    assert instant_range(sliding, "run_hour") == (first, last)
    for t in (first, first + 11 * HOUR, last):
        single = pr.client_profiles(pr.trailing_window(history, t), per_mac=per_mac)
        assert_same_rows(sliding.where(F.col("run_hour") == hour_literal(t)).select(single.columns), spark_rows(single))
    # Runs after the last row still see the rows of the day before.
    late = pr.sliding_profiles(history, end + 20 * HOUR, end + 30 * HOUR)
    assert instant_range(late, "run_hour")[1] == end + 24 * HOUR
