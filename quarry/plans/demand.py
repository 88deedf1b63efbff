"""Forecast of the units that customers will order, for restocking."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.order_lines import load_lines, valid_lines
from quarry.plans.orders import current_orders_of
from quarry.session import cut_lineage

#: Months to forecast, and months at the end of each history on which the error is measured.
AHEAD = 3
#: Each month, a trend keeps this share of its strength.
DAMPING = 0.9
#: How strongly a new month moves the level, and the level the trend. Each product takes the pair
#: that would have foreseen its past months best.
LEVEL_WEIGHTS, TREND_WEIGHTS = (0.1, 0.3, 0.6), (0.0, 0.1, 0.3)


def next_months(units: np.ndarray, ahead: int = AHEAD) -> np.ndarray:
    """The months after a history of at least one month, by exponential smoothing with a damped
    trend; never below zero."""
    of_level, of_trend = (x.ravel() for x in np.meshgrid(LEVEL_WEIGHTS, TREND_WEIGHTS))
    level, trend = np.full(len(of_level), float(units[0])), np.zeros(len(of_level))
    missed = np.zeros(len(of_level))
    for value in units[1:]:
        expected = level + DAMPING * trend
        surprise = value - expected
        missed += np.abs(surprise)
        level = expected + of_level * surprise
        trend = DAMPING * trend + of_level * of_trend * surprise
    best = missed.argmin()
    return np.maximum(level[best] + trend[best] * np.cumsum(DAMPING ** np.arange(1, ahead + 1)), 0)


def forecast_units(monthly: DataFrame) -> DataFrame:
    """Forecast from ``product_code``, ``month`` (its first day) and ``units``, one row for each
    month with orders. Other months since a product's first order count as zero.

    ``held_out_error`` is the mean error in units over the last months when they are forecast from
    those before; ``repeat_error`` is that of repeating the last month before them. Both are NULL
    for products with no earlier month. A task holds one product's months, never its orders.
    """
    last = monthly.agg(F.max("month")).first()[0]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        at = np.array([12 * (last.year - m.year) + last.month - m.month for m in rows["month"]])
        units = np.zeros(at.max() + 1)
        units[at.max() - at] = rows["units"]
        past, recent = units[:-AHEAD], units[-AHEAD:]
        errors = [np.abs(x - recent).mean() if len(past) else None
                  for x in (next_months(past) if len(past) else 0, past[-1] if len(past) else 0)]
        months = [last.year * 12 + last.month + i for i in range(AHEAD)]
        return pd.DataFrame({
            "product_code": rows["product_code"].iloc[0],
            "month": [last.replace(year=m // 12, month=m % 12 + 1) for m in months],
            "units": next_months(units), "held_out_error": errors[0], "repeat_error": errors[1]})

    return monthly.groupBy("product_code").applyInPandas(
        run, "product_code string, month date, units double, held_out_error double, repeat_error double")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product that customers will order in each of the three months after the last
    order, from all valid lines of known orders."""
    orders = current_orders_of(spark, data_dir, ["order_date"]).select("order_number", "order_date")
    monthly = (valid_lines(load_lines(spark, data_dir)).select("order_number", "product_code", "quantity")
               .join(orders.where("order_date IS NOT NULL"), "order_number")
               .groupBy("product_code", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("quantity").alias("units")))
    return forecast_units(cut_lineage(monthly))
