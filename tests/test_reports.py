"""Reports against SQL, and the laws of the stored click table and of sensor files."""

from __future__ import annotations

import os

import pytest

from chronoflow.plans import reports
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_root(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, sql", [
    (reports.clean_clicks, reports.CLEAN_CLICKS_SQL), (reports.purchase_paths, reports.PURCHASE_PATHS_SQL),
    (reports.active_devices_report, reports.ACTIVE_DEVICES_REPORT_SQL), (reports.activity_streaks, reports.ACTIVITY_STREAKS_SQL)])
def test_report_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, data_root(scale)), duck_for(data_root(scale)), sql)


def test_clean_clicks_run_again_replace_the_rows(spark, small_root, tmp_path):
    first = reports.clean_clicks(spark, small_root)
    rows = first.count()
    # Cleaning the clean clicks changes nothing, and the table then holds these and no others.
    first.drop("day").coalesce(1).write.parquet(f"{tmp_path}/behavior_events.parquet")
    kept = spark.read.parquet(f"{tmp_path}/behavior_events.parquet")
    again = reports.clean_clicks(spark, str(tmp_path))
    assert again.count() == rows == spark.table("clean_clicks").count() > 0
    assert again.drop("day").exceptAll(kept.select(*again.drop("day").columns)).count() == 0
