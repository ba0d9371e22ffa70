"""Monthly drift against exact shares, and plays kept equal to a corrected log."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.operators.tables import TableStore
from starloom.plans import arrivals_drift


def exact_shift(old, new, numeric):
    old, new = ([x for x in side if x is not None] for side in (old, new))
    if not old or not new:
        return None
    if numeric:
        return max(abs(np.mean([y <= x for y in old]) - np.mean([y <= x for y in new])) for x in {*old, *new})
    return max(abs(old.count(x) / len(old) - new.count(x) / len(new)) for x in {*old, *new})


def test_drift_is_within_its_error(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = []
    for month, (mean, missing) in {1.0: (0, 0.1), 2.0: (0.1, 0.5), 4.0: (3, 1.0)}.items():
        for i in range(1500):
            code = None if rng.random() < missing else f"c{int(rng.exponential(3 + month))}"
            rows.append((2025.0, month, float(rng.normal(mean)), float(rng.integers(0, 3)), code, f"id{month}-{i}"))
    table = spark.createDataFrame(rows, "i94yr double, i94mon double, x double, few double, code string, id string")
    store = TableStore(spark, str(tmp_path / "s"))
    arrivals_drift.store_month_summaries(store, table)
    found = arrivals_drift.compare_months(store.read("arrivals_summary")).collect()
    assert len(found) == 2 * 4
    for r in found:
        column = table.columns.index(r.column_name)
        old, new = ([x[column] for x in rows if x[1] == m] for m in ({2.0: 1.0, 4.0: 2.0}[r.month], r.month))
        assert r.null_share == pytest.approx(new.count(None) / 1500) and r.previous_null_share == pytest.approx(old.count(None) / 1500)
        expected = exact_shift(old, new, r.column_name in ("x", "few"))
        assert r["shift"] == (None if expected is None else pytest.approx(expected, abs=0.01))
