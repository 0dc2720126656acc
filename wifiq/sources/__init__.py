"""Sources (declared-schema table reads) and sinks (staging and history writes)."""
from wifiq.sources.tables import (
    SchemaMismatch,
    check_schema,
    client_hour_history,
    cpe_device_events,
    gateway_reports,
    modem_tier_daily,
    read_table,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "check_schema",
    "client_hour_history",
    "cpe_device_events",
    "gateway_reports",
    "modem_tier_daily",
    "read_table",
    "table_path",
]
