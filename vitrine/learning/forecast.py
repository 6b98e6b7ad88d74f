"""Daily revenue forecasting per category.

A single category's daily series is too noisy to fit, so all categories share the shop-wide trend
and seasonality and differ only in level. Days with no sales across the shop are excluded from both
estimates. The same model handles any length of history: with fewer observed days, trend and
seasonality are regularised more strongly and levels give more weight to recent days.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.sales import with_category
from vitrine.functions import money
from vitrine.operators.frames import literal_array
from vitrine.scratch import checkpoint

_DAYS_PER_YEAR = 365.25

# Ridge penalty on trend and annual seasonality given one year of sales. It falls with the square of
# the observed days, because the two are only identifiable once the seasons begin to repeat.
_PENALTY_AFTER_ONE_YEAR = 20.0
_WEEKDAY_PENALTY = 0.5

# Half-life in days of the level's exponential weighting, ranging from no history to infinite.
_SHORTEST_HALF_LIFE, _LONGEST_HALF_LIFE = 14, 240


def forecast_revenue(
    sales: DataFrame, catalogue: DataFrame, cutoff: date, horizon: int = 28
) -> DataFrame:
    """Return forecast and actual revenue per category for the ``horizon`` days after ``cutoff``."""
    day_offset = F.col("ahead")
    revenue = F.col("actual_revenue")
    daily = checkpoint(
        with_category(
            sales.where(F.col("data_venda") <= cutoff + timedelta(horizon)), catalogue
        )
        .groupBy("categoria", F.datediff("data_venda", F.lit(cutoff)).alias("ahead"))
        .agg(money.total_revenue().alias("actual_revenue"))
    )
    train_df = daily.where(day_offset <= 0)
    # Only one total per day of history is collected to the driver.
    totals = dict(
        sorted(
            train_df.groupBy(day_offset).agg(F.sum(revenue).cast("double")).collect()
        )
    )
    train_days = np.array(list(totals) or [0])
    fitted, forecast = np.split(
        _fit_trend_and_seasonality(
            totals, np.append(train_days, np.arange(horizon) + 1)
        ),
        [len(train_days)],
    )
    # Adjust for intermittent demand by dividing by the median interval between days with sales.
    forecast /= np.median(np.diff(train_days, append=1))

    history_weight = len(train_days) ** 2 / (len(train_days) ** 2 + _DAYS_PER_YEAR**2)
    half_life = _SHORTEST_HALF_LIFE + history_weight * (
        _LONGEST_HALF_LIFE - _SHORTEST_HALF_LIFE
    )
    last_day = int(train_days[-1])
    expected_total = float(fitted @ 2 ** ((train_days - last_day) / half_life))
    weighted_revenue = revenue * F.pow(2.0, (day_offset - last_day) / half_life)
    exploded_forecast = F.posexplode(literal_array(forecast.tolist(), "double"))
    return (
        train_df.groupBy("categoria")
        .agg((F.sum(weighted_revenue) / expected_total).alias("level"))
        .select("categoria", "level", exploded_forecast.alias("position", "rhythm"))
        .withColumn("ahead", F.col("position") + 1)
        .join(daily, ["categoria", "ahead"], "left")
        .select(
            "categoria",
            F.date_add(F.lit(cutoff), day_offset).alias("data_venda"),
            money.revenue_or_zero(revenue).alias("actual_revenue"),
            (F.col("level") * F.col("rhythm")).alias("forecast_revenue"),
        )
    )


def _fit_trend_and_seasonality(
    totals: dict[int, float], days: np.ndarray
) -> np.ndarray:
    """Fit weekday, trend and annual effects and return the expected relative revenue on ``days``.

    ``days`` must start with the keys of ``totals``. The log-linear model is fitted by iteratively
    reweighted least squares, which makes it robust to promotions and outlier dates.
    """
    if not totals:
        return np.ones(len(days))
    years = days / _DAYS_PER_YEAR
    angle = 2 * np.pi * years
    # The trend is near-linear for a few years, then flattens to limit the leverage of old dates.
    trend = 5 * np.arcsinh(years / 5)
    design_matrix = np.column_stack(
        [days**0, np.eye(7)[days % 7], trend, np.sin(angle), np.cos(angle)]
    )
    penalty = _PENALTY_AFTER_ONE_YEAR * (_DAYS_PER_YEAR / len(totals)) ** 2
    ridge = np.diag([0, *[_WEEKDAY_PENALTY] * 7, *[penalty] * 3])
    x = design_matrix[: len(totals)]
    y = np.log(list(totals.values()))
    residuals = np.abs(y - np.median(y))
    for _ in range(8):
        weights = 1 / (1 + (residuals / max(3 * np.median(residuals), 0.01)) ** 2)
        coefficients = np.linalg.solve((x.T * weights) @ x + ridge, (x.T * weights) @ y)
        residuals = np.abs(y - x @ coefficients)
    return np.exp(design_matrix @ coefficients)
