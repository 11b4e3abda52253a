"""Every job with a SQL file beside it must equal that SQL run by DuckDB
over the same tables, on the regular tables and on the odd ones (nulls,
repeats, conflicting keys)."""

from __future__ import annotations

from pathlib import Path

import pytest

from cyclesight.jobs import ingest, models, reports, telemetry
from oracle import assert_same_rows, duck

SQL_DIR = Path(__file__).resolve().parents[1] / "cyclesight" / "jobs" / "sql"
MODULES = (telemetry, ingest, reports, models)
ORDERED = {"scaling_curve"}


def _job(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    tables = str(data_root / scale)
    df = _job(name)(spark, tables)
    rows = df.collect()
    cols, expected = duck(tables, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(rows, df.columns, cols, expected, ordered=name in ORDERED)
