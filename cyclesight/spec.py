"""Column layout and default parameters of run-to-failure telemetry.

A telemetry table has one row per (fleet, unit, cycle): three operating
settings and 21 sensor readings.  The last cycle recorded for a unit is taken
as its failure.  Every operator in the package reads its column names from
here, so a differently shaped dataset only needs a different ``TelemetrySpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

FLEET = "fleet_code"
UNIT = "unit_nr"
CYCLE = "time_cycles"
SETTINGS = ("setting_1", "setting_2", "setting_3")
SENSORS = tuple(f"s_{i}" for i in range(1, 22))

# Experiment constants: seed, label horizon (inclusive), window length in rows,
# bucket count, constant-sensor cutoff, z-score epsilon, row-id stride, trees.
SEED = 42
HORIZON = 30
WINDOW = 20
BUCKETS = 4
MIN_STDDEV = 1e-6
ZSCORE_EPS = 1e-9
ROW_STRIDE = 100000
TREES = 100
MAX_SAMPLES = 256

# Detector configurations, in report order.
CONFIGS = ("C1_ref", "C2_naive", "C3_win_unaware", "C4_proposed")
METRICS = ("auc", "ap", "precision", "recall", "f1")


@dataclass(frozen=True)
class TelemetrySpec:
    """Names of the key, order, setting and sensor columns of one dataset."""

    fleet: str = FLEET
    unit: str = UNIT
    cycle: str = CYCLE
    settings: tuple[str, ...] = SETTINGS
    sensors: tuple[str, ...] = SENSORS
    extra_order: tuple[str, ...] = field(default=())

    @property
    def series(self) -> tuple[str, str]:
        return (self.fleet, self.unit)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.fleet, self.unit, self.cycle, *self.settings, *self.sensors)

    @property
    def tie_order(self) -> tuple[str, ...]:
        """Row order within a series: cycle, then every value column.

        Repeated (unit, cycle) keys make a frame ambiguous; ordering on all
        remaining columns makes window results independent of storage order.
        """
        return (self.cycle, *self.settings, *self.sensors, *self.extra_order)


DEFAULT = TelemetrySpec()
