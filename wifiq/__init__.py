"""Home Wi-Fi quality analytics on Spark: flatten, unify, inventory and scoring of gateway telemetry."""

from wifiq.config import DEFAULT_RUN, FlattenConfig, RunConfig, ScoreConfig
from wifiq.plans.pipeline import device_inventory, flatten_telemetry, run_pipeline, score, unify_clients

__all__ = [
    "DEFAULT_RUN",
    "FlattenConfig",
    "RunConfig",
    "ScoreConfig",
    "device_inventory",
    "flatten_telemetry",
    "run_pipeline",
    "score",
    "unify_clients",
]
