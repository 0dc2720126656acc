"""Each query with a SQL statement of its result agrees with DuckDB on the same tables.

Runs on the sf0.01 tables and on the small odd tables (NULLs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from compare import assert_close_by_key, assert_same_rows
from conftest import data_dir, duck_rows
from wifiq.plans import analytics, hourly, incidents, inventory, jobs, labels, scores
from wifiq.plans.statements import sql_statements
from wifiq.streaming import queries as streams
from wifiq.streaming import versions

QUERIES = {
    "client_profile_24h": scores.client_profile_24h,
    "client_wifi_score": scores.client_wifi_score,
    "household_wifi_score": scores.household_wifi_score,
    "gateway_model_map": analytics.gateway_model_map,
    "firmware_rollout_hourly": analytics.firmware_rollout_hourly,
    "firmware_change_gateways": analytics.firmware_change_gateways,
    "reboot_reason_summary": analytics.reboot_reason_summary,
    "error_code_hourly": analytics.error_code_hourly,
    "channel_utilization_hourly": analytics.channel_utilization_hourly,
    "busy_channel_gateways": analytics.busy_channel_gateways,
    "thermal_hotspots": analytics.thermal_hotspots,
    "client_count_reconciliation": analytics.client_count_reconciliation,
    "cmts_health_rollup": analytics.cmts_health_rollup,
    "gateway_uptime_resets": analytics.gateway_uptime_resets,
    "reporting_gaps": analytics.reporting_gaps,
    "client_first_seen": analytics.client_first_seen,
    "postal_code_signal_summary": analytics.postal_code_signal_summary,
    "worst_gateways_by_signal": analytics.worst_gateways_by_signal,
    "roaming_clients": analytics.roaming_clients,
    "clients_on_many_gateways": analytics.clients_on_many_gateways,
    "household_daily_clients": analytics.household_daily_clients,
    "household_usage_concentration": analytics.household_usage_concentration,
    "client_presence_sessions": analytics.client_presence_sessions,
    "pod_households_summary": analytics.pod_households_summary,
    "streaming_device_usage": analytics.streaming_device_usage,
    "tier_vs_signal": analytics.tier_vs_signal,
    "history_rerun_dedupe": jobs.history_rerun_dedupe,
    "rerun_needed_hours": jobs.rerun_needed_hours,
    "tier_change_modems": inventory.tier_change_modems,
    "device_type_mix": inventory.device_type_mix,
    "device_label_conflicts": inventory.device_label_conflicts,
    "inventory_snapshot_coverage": inventory.inventory_snapshot_coverage,
    "inventory_unseen_devices": inventory.inventory_unseen_devices,
    "stream_gateway_hour_counts": streams.stream_gateway_hour_counts,
    "stream_error_alerts": streams.stream_error_alerts,
    "stream_reboot_alerts": streams.stream_reboot_alerts,
    "stream_dedupe_reports": streams.stream_dedupe_reports,
}
# Results whose last rounding step may differ by one unit on ties.
ROUNDING_TIES = {
    "household_wifi_score": ["HOUSEHOLD_HAPPINESS_INDEX"],
    "score_run": ["HOUSEHOLD_HAPPINESS_INDEX"],
    "postal_code_score_summary": ["mean_score", "median_score"],
    "score_drop_alerts": ["score_before", "score_after", "drop"],
}

for name in sql_statements():
    for module in (hourly, scores, analytics, incidents, inventory, jobs, labels, streams, versions):
        if name not in QUERIES and hasattr(module, name):
            QUERIES[name] = getattr(module, name)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(sql_statements()))
def test_query_matches_sql(spark, name, sf):
    assert name in QUERIES, f"no library function registered for {name}"
    result = QUERIES[name](spark, data_dir(sf))
    expected = duck_rows(sf, sql_statements()[name])
    assert list(expected.columns) == result.columns
    if name in ROUNDING_TIES:
        # The household sum may land on either side of a rounding tie.
        values = ROUNDING_TIES[name]
        keys = [c for c in result.columns if c not in values]
        for v in values:
            assert_close_by_key(result, expected, keys, v, 0.0100001)
    else:
        assert_same_rows(result, expected)
