"""The choice of forecasters against each forecaster's own job, run once per past date."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from shiftcast.plans import model_jobs as MJ

AS_OF = datetime(2024, 3, 14, 14)


def test_seasonal_model_keeps_up_with_last_week(spark, sf001, tmp_path):
    rows = MJ.forecaster_selection(spark, sf001, AS_OF, out=str(tmp_path / "chosen")).collect()
    total = defaultdict(float)
    for row in rows:
        total[row["forecaster"]] += row["mae"] * row["pairs"]
    assert total["seasonal"] <= 1.2 * total["last_week"]
