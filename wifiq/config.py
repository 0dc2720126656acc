"""Constants and switches of the Wi-Fi quality pipeline.

Every number that decides a score lives here, so that a deployment can tune
thresholds and weights without touching the DataFrame code.  The defaults
reproduce the scoring rules the hourly jobs have always used, including a few
long-standing oddities; each oddity has a switch that turns on the obvious fix.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Hardware family of a gateway, keyed by the first six characters of its
# firmware version (case-sensitive).  Anything else maps to the text "None".
FIRMWARE_FAMILIES: dict[str, str] = {
    "TG3482": "XB6-A",
    "CGM414": "XB6-T",
    "CGM433": "XB7-T",
    "TG4482": "XB7-C",
    "CGM498": "XB8-T",
}
UNKNOWN_FAMILY = "None"

# Lower RSSI bound (dBm) per family and band, for the low, middle and high
# rate tiers.  The upper bound is -30 dBm everywhere.
RSSI_FLOORS: dict[tuple[str, str], tuple[float, float, float]] = {
    ("XB6-A", "2G"): (-77.0, -81.0, -72.0),
    ("XB6-A", "5G"): (-89.0, -95.0, -78.0),
    ("XB6-T", "2G"): (-77.0, -78.0, -75.0),
    ("XB6-T", "5G"): (-87.0, -88.0, -82.0),
    ("XB7-C", "2G"): (-84.0, -85.0, -82.0),
    ("XB7-C", "5G"): (-94.0, -94.0, -85.0),
    ("XB7-T", "2G"): (-84.0, -85.0, -82.0),
    ("XB7-T", "5G"): (-94.0, -94.0, -85.0),
    ("XB8-T", "2G"): (-84.0, -88.0, -75.0),
    ("XB8-T", "5G"): (-87.0, -90.0, -84.0),
    ("XB8-T", "6G"): (-87.0, -90.0, -84.0),
}
RSSI_CEILING = -30.0
TIERS = ("low", "middle", "high")
# Receive-rate tier limits on the median maximum receive rate (Mbps).
TIER_LOW_MAX = 144.0
TIER_MIDDLE_MAX = 444.0

# Signal-to-noise bounds (dB), the same for every profile.
SNR_FLOOR = 10.0
SNR_CEILING = 30.0

BANDS = ("2G", "5G", "6G")


@dataclass(frozen=True)
class ScoreConfig:
    """Weights, thresholds and switches of the client and household scores."""

    # Client score weights, added in this order.  They total 0.95.
    w_rssi: float = 0.30
    w_snr: float = 0.25
    w_rx: float = 0.10
    w_tx: float = 0.10
    w_util: float = 0.10
    w_reboot: float = 0.10
    w_retransmission: float = 0.0

    # Utilization score falls linearly from util_low to util_high percent.
    util_low: float = 60.0
    util_high: float = 100.0
    # Reboot score reaches 0 at this many reboots in the window.
    reboot_limit: float = 6.0

    # Household quadrants: modulation high above this median maxtx,
    # usage high at or above this packet share.
    modulation_high_above: float = 444.0
    usage_high_from: float = 0.60
    # Base weights of the four quadrants (modulation/usage).
    base_hh: float = 0.40
    base_hl: float = 0.25
    base_lh: float = 0.30
    base_ll: float = 0.10

    # Trailing window: T - window_hours .. T, both ends included.
    window_hours: int = 24

    # With fix_pod_scale, a pod's score rises over so many dB from -100.
    pod_range: float = 70.0

    # Switches.  False reproduces the historical numbers.
    # The SNR score is replaced by the RSSI score when strictly between 0 and 1.
    fix_snr_fallback: bool = False
    # XB7-T 2G low tier scales SNR with the RSSI bounds.
    fix_xb7t_snr_bounds: bool = False
    # Pods: -30 dBm scores 29 and -90 dBm scores 90.
    fix_pod_scale: bool = False
    # Link-rate ratios are not clamped to 1.
    clamp_link_rates: bool = False
    # Household weights take modulation high at >= 444 instead of > 444.
    single_modulation_boundary: bool = False
    # Device type is turned into "unknown" when known (labels inverted).
    clean_labels_like_brand: bool = False
    # One profile per MAC instead of one per reported client count.
    one_profile_per_mac: bool = False


@dataclass(frozen=True)
class FlattenConfig:
    """Switches of the flatten and unify steps.  False reproduces the historical rows."""

    # A NULL metric list pads with NULL instead of dropping the band's clients.
    null_list_as_empty: bool = False
    # RSSI, noise and packets take the numeric maximum, not the largest text.
    numeric_max: bool = False
    # A rebooting report counts once, not once per 5 GHz client position.
    reboot_once_per_report: bool = False
    # 2G pods are kept even in gateway-hours without a 5G pod.
    keep_lone_2g_pods: bool = False
    # 6 GHz packets, SNR, maximum rates, retransmissions and errors are parsed
    # instead of stored as 0.
    parse_6g_metrics: bool = False
    # Inventory MACs match telemetry MACs in any case and with '-' or ':'.
    match_mac_any_spelling: bool = False


DEFAULT_FLATTEN = FlattenConfig()


@dataclass(frozen=True)
class RunConfig:
    """Timing of the hourly jobs."""

    # A run at T ingests reports of hour T - lag_hours.
    lag_hours: int = 4
    # The inventory snapshot used at run date D is dated D - inventory_lag_days.
    inventory_lag_days: int = 3
    # The service tier used at run date D is dated D - tier_lag_days.
    tier_lag_days: int = 2
    score: ScoreConfig = field(default_factory=ScoreConfig)
    flatten: FlattenConfig = field(default_factory=FlattenConfig)


DEFAULT_SCORE = ScoreConfig()
DEFAULT_RUN = RunConfig()
