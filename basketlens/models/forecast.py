"""Daily sales forecasts per department, used as the baseline for evaluating promotions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from basketlens.frames import create_empty_df
from basketlens.functions.days import DayRange, day_of_week
from basketlens.functions.money import to_dollars, sum_cents, sum_where
from basketlens.operators.dimensions import with_product_attributes
from basketlens.operators.intervals import get_day_range
from basketlens.schemas import DOUBLE, INT, TEXT, build_schema
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables

FORECAST_SCHEMA = build_schema(
    department=TEXT,
    day=INT,
    actual_sales=DOUBLE,
    naive_sales=DOUBLE,
    forecast_sales=DOUBLE,
)

# Candidate half-lives of the sales level, in weeks. Ties are broken by list order.
HALF_LIVES = (4, 2, 8, 16)
NUM_BACKTESTS = 3
# Number of days with sales at which department and chain-wide seasonality get equal weight.
SEASONALITY_PRIOR_DAYS = 200
SEASONALITY_HALF_LIFE = 52


def department_sales_forecast(
    spark: SparkSession, source: Source, horizon_days: int = 28, held_out_days: int = 28
) -> DataFrame:
    """Forecast each department's daily sales ``horizon_days`` ahead.

    The forecast is an exponentially smoothed level times a weekday factor. It starts
    ``held_out_days`` before the end of the data so it can be evaluated against ``actual_sales``
    and ``naive_sales``, the mean of the preceding horizon. Pass 0 to forecast future days.
    """
    tables = open_tables(spark, source)
    lines = tables["transaction_data"].dropna(subset="day")
    daily_sales = (
        with_product_attributes(lines, tables["product"], "department")
        .groupBy("department", "day")
        .agg(sum_cents().alias("sales"))
    )
    daily_sales = materialize(daily_sales, "department-days")
    data_range = get_day_range(daily_sales)
    if data_range is None or data_range.last - held_out_days < data_range.first:
        return create_empty_df(spark, FORECAST_SCHEMA)

    train_range = DayRange(data_range.first, data_range.last - held_out_days)
    history = daily_sales.filter(train_range.holds() & isnotnull("department"))
    half_life = _select_half_life(history, train_range, horizon_days)
    levels = history.groupBy("department").agg(
        _mean_sales(train_range.last - horizon_days, horizon_days).alias("naive_sales"),
        _weighted_mean_sales(train_range, half_life).alias("level"),
    )
    forecast = greatest(col("level") * col("weekday_factor"), lit(0.0))
    actual = when(col("day") <= data_range.last, to_dollars(coalesce("sales", lit(0))))
    forecast_days = sequence(
        lit(train_range.last + 1), lit(train_range.last + horizon_days)
    )
    return (
        levels.withColumn("day", explode(forecast_days))
        .withColumn("week_day", day_of_week(col("day")))
        .join(
            _compute_weekday_factors(history, train_range), ["department", "week_day"]
        )
        .join(daily_sales, ["department", "day"], "left")
        .select(
            "department",
            "day",
            actual.alias("actual_sales"),
            "naive_sales",
            forecast.alias("forecast_sales"),
        )
    )


def _mean_sales(origin: int, num_days: int) -> Column:
    """Average daily sales over the ``num_days`` after day ``origin``, including zero-sales days."""
    return (
        to_dollars(
            sum_where(col("sales"), DayRange(origin + 1, origin + num_days).holds())
        )
        / num_days
    )


def _day_weight(train_range: DayRange, half_life: int) -> Column:
    """Return a weight that decays exponentially in whole-week steps to avoid weekday bias."""
    return F.pow(
        lit(0.5), floor((train_range.last - col("day").cast("long")) / 7) / half_life
    )


def _weekday_weights(train_range: DayRange, half_life: int) -> list[float]:
    """Return the total weight per weekday in ``train_range``, including days without sales."""
    decay = 0.5 ** (1 / half_life)
    day_counts = [
        (train_range.last - dow) // 7 - (train_range.first - 1 - dow) // 7
        for dow in range(1, 8)
    ]
    return [(1 - decay**count) / (1 - decay) for count in day_counts]


def _weighted_mean_sales(train_range: DayRange, half_life: int) -> Column:
    """Return the exponentially weighted mean of daily sales."""
    weighted_sum = sum_where(
        col("sales") * _day_weight(train_range, half_life), train_range.holds()
    )
    return to_dollars(weighted_sum) / sum(_weekday_weights(train_range, half_life))


def _select_half_life(
    history: DataFrame, train_range: DayRange, horizon_days: int
) -> int:
    """Select the half-life with the lowest absolute backtest error across all departments."""
    origins = [
        train_range.last - step * horizon_days for step in range(1, NUM_BACKTESTS + 1)
    ]
    folds = [
        DayRange(train_range.first, origin)
        for origin in origins
        if origin >= train_range.first
    ]

    def backtest_error(half_life: int) -> Column:
        errors = (
            _weighted_mean_sales(fold, half_life) - _mean_sales(fold.last, horizon_days)
            for fold in folds
        )
        return sum(map(F.abs, errors), lit(0.0)).alias(f"error_{half_life}")

    department_errors = history.groupBy("department").agg(
        *map(backtest_error, HALF_LIVES)
    )
    total_errors = list(
        department_errors.drop("department").groupBy().sum().fillna(0).first()
    )
    return HALF_LIVES[total_errors.index(min(total_errors))]


def _compute_weekday_factors(history: DataFrame, train_range: DayRange) -> DataFrame:
    """Compute each department's weekday-to-mean sales ratios, shrunk toward the chain-wide ratios.

    Uses all training weeks, with older ones downweighted. Unobserved weekdays get a factor of 1.
    """
    has_sales = col("sales") > 0
    weekday = day_of_week(col("day"))
    weighted_sales = col("sales") * _day_weight(train_range, SEASONALITY_HALF_LIFE)
    weekday_means = [
        try_divide(sum_where(weighted_sales, has_sales & (weekday == dow)), lit(weight))
        for dow, weight in enumerate(
            _weekday_weights(train_range, SEASONALITY_HALF_LIFE), 1
        )
    ]
    weekday_sales = (
        history.groupBy("department")
        .agg(count_if(has_sales).alias("days"), array(*weekday_means).alias("sales"))
        .select("department", "days", posexplode("sales").alias("offset", "sales"))
        .withColumn("chain_sales", F.sum("sales").over(Window.partitionBy("offset")))
    )

    def seasonal_index(sales_col: str) -> Column:
        mean = avg(sales_col).over(Window.partitionBy("department"))
        return coalesce(try_divide(sales_col, mean), lit(1.0))

    dept_weight = col("days") / (col("days") + SEASONALITY_PRIOR_DAYS)
    factor = dept_weight * seasonal_index("sales") + (1 - dept_weight) * seasonal_index(
        "chain_sales"
    )
    return weekday_sales.select(
        "department",
        (col("offset") + 1).alias("week_day"),
        factor.alias("weekday_factor"),
    )
