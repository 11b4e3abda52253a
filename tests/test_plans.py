"""Plan shapes: one window stage per feature set, partitioned windows only,
pushdown into the Parquet scan."""

from __future__ import annotations

import re

import pytest

from cyclesight.jobs import ingest, telemetry
from cyclesight.plans.prepare import prepare_telemetry
from cyclesight.session import fleets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_features_are_one_window_over_one_exchange(spark, data_root):
    plan = _plan(telemetry.series_window_features(spark, str(data_root / "sf0.001")))
    assert len(re.findall(r"\bWindow \[", plan)) == 1
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 1 and "fleet_code" in exchanges[0] and "unit_nr" in exchanges[0]


def test_no_unpartitioned_window_over_rows(spark, data_root):
    tables = str(data_root / "sf0.001")
    for job in (telemetry.bucket_window_features, telemetry.rolling_std, telemetry.horizon_label):
        plan = _plan(job(spark, tables))
        assert "SinglePartition" not in plan
        for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
            assert not spec.startswith(("specifiedwindowframe", "_slice")), spec


def test_scans_prune_columns_and_partitions(spark, data_root):
    tables = str(data_root / "sf0.001")
    plan = _plan(telemetry.fleet_summary(spark, tables))
    assert "ReadSchema: struct<fleet_code:string,unit_nr:bigint>" in plan
    plan = _plan(ingest.parquet_scan(spark, tables))
    assert "PartitionFilters: [isnotnull(fleet_code" in plan


def test_lifetimes_of_few_units_reach_the_rows_without_a_shuffle(spark, data_root):
    plan = _plan(telemetry.remaining_life(spark, str(data_root / "sf0.001")))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
