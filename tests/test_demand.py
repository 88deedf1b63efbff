"""The forecast of units on histories made up here, and on the test tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from quarry.plans import demand


def test_forecast_follows_level_and_trend():
    assert demand.next_months(np.full(12, 7.0)).tolist() == [7, 7, 7]
    assert demand.next_months(np.array([4.0])).tolist() == [4, 4, 4]
    rising = demand.next_months(np.arange(1.0, 25))
    assert 20 < rising[0] < rising[1] < rising[2] < 28
    assert demand.next_months(np.arange(24.0, 0, -4)).min() >= 0


def test_months_without_orders_count_as_zero(spark):
    month = lambda m: dt.date(2023 + m // 12, m % 12 + 1, 1)
    rows = ([("steady", month(m), 5) for m in range(12)] + [("new", month(11), 8)]
            + [("ended", month(0), 9)] + [(None, month(m), 2) for m in range(8, 12)])
    got = {}
    for r in demand.forecast_units(spark.createDataFrame(
            rows, "product_code string, month date, units long")).collect():
        got.setdefault(r["product_code"], {})[r["month"]] = r
    assert set(got) == {"steady", "new", "ended", None}
    assert all(sorted(months) == [month(12), month(13), month(14)] for months in got.values())
    steady, new, ended = (got[p][month(12)] for p in ("steady", "new", "ended"))
    assert (steady["units"], steady["held_out_error"], steady["repeat_error"]) == (5, 0, 0)
    assert (new["units"], new["held_out_error"]) == (8, None)
    assert ended["units"] < 1 and ended["repeat_error"] == 0
    assert got[None][month(14)]["units"] == pytest.approx(2)


def test_every_ordered_product_gets_three_months(spark):
    rows = demand.demand_forecast(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").collect()
    assert rows and len(rows) == 3 * len({r["product_code"] for r in rows})
    assert len({r["month"] for r in rows}) == 3 and all(r["units"] >= 0 for r in rows)
