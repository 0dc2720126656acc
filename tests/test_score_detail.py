"""Diagnostic scores against the score table, and household segments on clear groups."""

from __future__ import annotations

import pytest

from conftest import data_dir
from wifiq.config import DEFAULT_SCORE
from wifiq.plans import scores
from wifiq.schemas import HOUSEHOLD_KEYS


def test_detail_has_the_scores_of_the_score_table_and_weights_add_up(spark):
    columns = [*HOUSEHOLD_KEYS, "clientMac", "tag", "WIFI_HAPPINESS_INDEX", "HOUSEHOLD_HAPPINESS_INDEX"]
    detail = scores.score_detail_run(spark, data_dir("sf0.001")).where("household_scored").collect()
    table = scores.score_run(spark, data_dir("sf0.001")).select(columns).collect()
    assert sorted(repr([r[c] for c in columns]) for r in detail) == sorted(repr(list(r)) for r in table)
    assert detail
    for r in detail:
        total = sum(r[f"n_{q}"] * r[f"w_{q}"] for q in ("hh", "hl", "lh", "ll"))
        assert total == pytest.approx(1.05) and r["total_weights"] == pytest.approx(1.05)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_drivers_add_up_to_what_the_score_lacks(spark, sf):
    detail = [r for r in scores.score_detail_run(spark, data_dir(sf)).collect() if r.household_scored and r.contribution is not None and r.client_type == "connected_client"]
    expected: dict[tuple, dict[str, float]] = {}
    for r in detail:
        modulation, usage = r.med_maxtx >= 444, r.packets_perc >= DEFAULT_SCORE.usage_high_from
        weight = r[f"w_{'h' if modulation else 'l'}{'h' if usage else 'l'}"]
        parts = expected.setdefault(tuple(r[k] for k in HOUSEHOLD_KEYS), dict.fromkeys(("rssi", "snr", "rx", "tx", "util", "reboot"), 0.0))
        for name, share in (("rssi", 0.3), ("snr", 0.25), ("rx", 0.1), ("tx", 0.1), ("util", 0.1), ("reboot", 0.1)):
            parts[name] += 100 * weight * share * (1 - min(r[f"norm_{name}"], 1))
    found = scores.household_score_drivers(spark, data_dir(sf)).collect()
    assert len(found) == 6 * len(expected) > 0
    for r in found:
        parts = expected[tuple(r[k] for k in HOUSEHOLD_KEYS)]
        assert r.lost_points >= 0 and abs(r.lost_points - parts[r.component]) < 1e-6
        assert sum(v > parts[r.component] + 2e-6 for v in parts.values()) < r.driver_rank
