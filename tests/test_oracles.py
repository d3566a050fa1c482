"""Every job against its expected-result SQL in DuckDB, on the small scale and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from chronoflow.plans import  visits
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_root(s))]
_DUCKS: dict[str, object] = {}


def _duck(scale: str):
    if scale not in _DUCKS:
        _DUCKS[scale] = duck_for(data_root(scale))
    return _DUCKS[scale]


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_distinct_within_bound(spark, scale):
    approx = visits.daily_distinct_pages_approx(spark, data_root(scale)).toPandas()
    exact = _duck(scale).execute(visits.DAILY_DISTINCT_PAGES_TOTALS_SQL).df()
    for frame in (approx, exact):
        frame["day"] = frame["day"].astype(str).str[:10]
    merged = approx.merge(exact, on=["user_id", "day"], how="outer")
    assert len(merged) == len(exact) == len(approx)
    err = (merged["approx_urls"] - merged["distinct_urls"]).abs()
    assert (err <= (merged["distinct_urls"] * 0.05).clip(lower=1)).all()
