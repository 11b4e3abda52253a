"""Result-document jobs against a brute force over the stored bodies."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest

from cyclesight.jobs import reports

CONFIGS = ("C1_ref", "C2_naive", "C3_win_unaware", "C4_proposed")


def _reject(name):
    raise ValueError(name)


def _entries(path: str) -> list[dict]:
    docs = pd.read_parquet(path)
    out = []
    for doc_id, written_at, body in zip(docs.doc_id, docs.written_at, docs.body):
        try:
            doc = json.loads(body, parse_constant=_reject)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for fleet, value in doc.items():
            if isinstance(value, dict):
                for c in CONFIGS:
                    m = value.get(c)
                    if isinstance(m, dict):
                        auc = m.get("auc")
                        out.append({"doc_id": int(doc_id), "written_at": written_at, "fleet_code": fleet, "config": c,
                                    "auc": None if isinstance(auc, bool) or not isinstance(auc, (int, float)) else float(auc),
                                    "f1": m.get("f1"), "present": [k for k in doc]})
    return out


def _r3(x) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_and_means(spark, data_root, scale):
    tables = str(data_root / scale)
    want = _entries(f"{tables}/result_docs.parquet")
    got = reports.results_json_scan(spark, tables).collect()
    assert sorted((r.doc_id, r.fleet_code, r.config, r.auc) for r in got) == sorted(
        (e["doc_id"], e["fleet_code"], e["config"], e["auc"]) for e in want)
    means = {r.config: r for r in reports.results_report(spark, tables).collect()}
    for c in CONFIGS:
        vals = [_r3(e["auc"]) for e in want if e["config"] == c and e["auc"] is not None]
        if not vals:
            continue
        exact = (sum(vals) / len(vals)).quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN)
        assert means[c].mean_auc == float(exact)
        assert means[c].entries == sum(1 for e in want if e["config"] == c)
