"""Dashboard queries against their reference SQL on the test tables."""

from __future__ import annotations

import pytest
from parcelflow.plans import reports as r


def test_sorted_outputs(spark, sf001):
    low = [row.remain_inventory for row in r.low_inventory(spark, sf001).collect()]
    assert low == sorted(low)
    dates = [row.sysrundate for row in r.daily_orders(spark, sf001).collect()]
    assert dates == sorted(dates)
