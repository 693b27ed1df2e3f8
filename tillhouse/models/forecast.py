"""Weekly demand forecast per department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_columns
from tillhouse.layers import open_layers
from tillhouse.model import PRODUCT

HORIZON_WEEKS = 8

_WEEKS_PER_YEAR = 52
# The trailing window for chain-wide growth, and the half-width of the centred window for a department's seasonal level.
_GROWTH_WEEKS = 13
_SEASON_WEEKS = 8


def department_demand_forecast(
    spark: SparkSession, source: str, cut_off: date = date(2024, 11, 3)
) -> DataFrame:
    """Return forecast and actual unit sales per department for the eight weeks starting at ``cut_off``."""
    layers = open_layers(spark, source)
    week_offset = F.expr(
        f"int(floor(datediff(sale_date, DATE '{cut_off}') / 7)) AS week"
    )
    sales = layers.describe(layers.sales(), PRODUCT, "department_id").filter(
        "department_id IS NOT NULL"
    )
    return forecast_weeks(
        sales.groupBy("department_id", week_offset).agg(*sum_columns("quantity"))
    ).selectExpr(
        "department_id",
        f"date_add(DATE '{cut_off}', 7 * ahead) AS week_start",
        "actual_quantity",
        "forecast_quantity",
    )


def forecast_weeks(
    weekly_sales: DataFrame, damping_threshold: float = 10.0
) -> DataFrame:
    """Forecast demand from ``quantity`` per ``department_id`` and ``week``, where week 0 is the first forecast week.

    Holidays cause sharp chain-wide swings, while a department's seasonality changes slowly and its weekly sales are
    noisy. The forecast is therefore the department's level around the same week last year, multiplied by that week's
    chain-wide lift and by chain-wide year-over-year growth. Departments with too little history fall back to their
    recent level.

    Levels are medians across weeks and lift is the median across departments, which limits the effect of a bulk order
    or data error without excluding any week. Lift above ``damping_threshold`` is damped logarithmically.
    """

    def quantity_expr(week: str) -> str:
        return f"coalesce(history[{week}], 0)"

    def median_quantity_expr(
        start_week: str | int, end_week: str | int, alias: str
    ) -> str:
        quantities = f"array_sort(transform(sequence({start_week}, {end_week}), week -> {quantity_expr('week')}))"
        return f"transform(array({quantities}), w -> (w[int((size(w) - 1) / 2)] + w[int(size(w) / 2)]) / 2)[0] AS {alias}"

    def chain_wide_expr(aggregate: str) -> str:
        return f"{aggregate} OVER (PARTITION BY ahead, is_seasoned)"

    histories = weekly_sales.groupBy("department_id").agg(
        F.expr("-min(week) AS weeks_known"),
        F.expr("map_from_entries(collect_list(struct(week, quantity))) AS history"),
    )
    features = (
        histories.filter("weeks_known > 0")
        .selectExpr("*", f"explode(sequence(0, {HORIZON_WEEKS - 1})) AS ahead")
        .selectExpr(
            "department_id",
            "ahead",
            f"weeks_known >= {_WEEKS_PER_YEAR + _GROWTH_WEEKS} AS is_seasoned",
            f"{quantity_expr('ahead')} AS actual_quantity",
            f"{quantity_expr(f'ahead - {_WEEKS_PER_YEAR}')} AS week_last_year",
            median_quantity_expr(f"-least(weeks_known, {_GROWTH_WEEKS})", -1, "recent"),
            median_quantity_expr(
                -_WEEKS_PER_YEAR - _GROWTH_WEEKS,
                -_WEEKS_PER_YEAR - 1,
                "recent_last_year",
            ),
            median_quantity_expr(
                f"ahead - {_WEEKS_PER_YEAR + _SEASON_WEEKS}",
                f"ahead - {_WEEKS_PER_YEAR - _SEASON_WEEKS}",
                "season_last_year",
            ),
        )
        .selectExpr(
            "*",
            chain_wide_expr(
                f"median({safe_divide('week_last_year', 'season_last_year')})"
            )
            + " AS lift",
            f"{safe_divide(chain_wide_expr('sum(recent)'), chain_wide_expr('sum(recent_last_year)'))} AS growth",
        )
    )
    damped_lift = f"if(lift > {damping_threshold}, {damping_threshold} * (1 + ln(lift / {damping_threshold})), lift)"
    seasonal_forecast = (
        f"if(is_seasoned, season_last_year * {damped_lift} * growth, NULL)"
    )
    return features.selectExpr(
        "department_id",
        "ahead",
        "actual_quantity",
        f"coalesce({seasonal_forecast}, recent) AS forecast_quantity",
    )
