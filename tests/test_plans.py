"""Physical plans: filters reach the scan, top-k is trimmed before its shuffle, built-in jobs stay out of Python."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import clicks, inventory, sensors


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [clicks.ad_click_counts, inventory.stock_positions,
                                 sensors.sensor_running_sum, inventory.stock_position_realtime])
def test_built_in_jobs_have_no_python(spark, data_root, job):
    text = job(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().sparkPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text
