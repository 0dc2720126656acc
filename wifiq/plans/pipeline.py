"""The public pipeline: the four hourly steps and the whole chain as one plan.

These take DataFrames and run parameters and return DataFrames; writing
staging and history tables is left to `wifiq.plans.hourly` and
`wifiq.plans.jobs`.  A run at run_date hour:00 (instant T) flattens the
reports of hour T - lag, uses the inventory snapshot of run_date - 3 days and
scores the trailing window T - 24h .. T.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiq.config import DEFAULT_RUN, RunConfig
from wifiq.functions.timeutil import run_instant
from wifiq.operators import telemetry as tm
from wifiq.plans import hourly
from wifiq.schemas import CLIENT_HOUR_COLUMNS


def flatten_telemetry(telemetry: DataFrame, run_date: dt.date | str, hour: int,
                      cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Long form of the run hour: one row per client or pod entry, metrics still as text."""
    window = tm.require_account(tm.run_window(telemetry, run_instant(run_date, hour), cfg.lag_hours))
    clients = tm.client_entries(window, cfg=cfg.flatten).withColumn("client_type", F.lit("connected_client"))
    pods = tm.pod_rows(window).withColumn("client_type", F.lit("pod"))
    return clients.unionByName(pods, allowMissingColumns=True)


def device_inventory(device_events: DataFrame, run_date: dt.date | str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """One row per device listed in the snapshots of run_date - 3 days."""
    return hourly.inventory_job(device_events, run_date, cfg)


def unify_clients(telemetry: DataFrame, devices: DataFrame, run_date: dt.date | str, hour: int,
                  cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The 38-column client-hour rows of the run hour, labelled from `devices`."""
    return hourly.unify_job(telemetry, devices, run_instant(run_date, hour), cfg)


def score(history: DataFrame, run_date: dt.date | str, hour: int, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The 28-column score table of the run."""
    return hourly.score_job(history, run_instant(run_date, hour), cfg)


def run_pipeline(telemetry: DataFrame, device_events: DataFrame, history: DataFrame,
                 run_date: dt.date | str, hour: int, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Raw reports to scores in one plan: the run hour is unified and scored with the history."""
    devices = device_inventory(device_events, run_date, cfg)
    unified = unify_clients(telemetry, devices, run_date, hour, cfg)
    return score(history.select(*CLIENT_HOUR_COLUMNS).unionByName(unified), run_date, hour, cfg)
