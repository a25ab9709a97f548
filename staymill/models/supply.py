"""Linear trend forecasts of short-term rental supply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.functions.numbers import exact_ratio, to_wide_decimal
from staymill.functions.stays import is_short_term_home
from staymill.operators.snapshots import Snapshots
from staymill.rules import SHORT_TERM_NIGHTS

DAYS_PER_WEEK = 7


def forecast_supply(
    states: DataFrame,
    snapshots: Snapshots,
    weeks_ahead: int,
    night_limit: int = SHORT_TERM_NIGHTS,
) -> DataFrame:
    """Fit a linear trend to each neighbourhood's count of short-term entire homes and extrapolate it.

    Least squares needs only sums. The time sums are the same for all neighbourhoods, and a snapshot
    without homes contributes nothing to the other sums, so no zero-filling is needed. Time is measured
    in whole days, which keeps every sum exact.
    """
    day_offsets = [
        day - snapshots.days_since_epoch[-1] for day in snapshots.days_since_epoch
    ]
    n_snapshots = len(day_offsets)
    day_sum = sum(day_offsets)
    # A single snapshot has zero variance and zero covariance, so falling back to 1 gives a zero slope.
    scaled_var = n_snapshots * sum(day * day for day in day_offsets) - day_sum**2 or 1

    day = F.datediff("snapshot_date", snapshots.newest)
    home_sum = to_wide_decimal(F.count("*"))
    scaled_cov = to_wide_decimal(F.sum(day)) * n_snapshots - home_sum * day_sum
    forecast_numerator = home_sum * scaled_var + scaled_cov * (
        weeks_ahead * DAYS_PER_WEEK * n_snapshots - day_sum
    )
    return (
        states.filter(is_short_term_home(night_limit))
        .groupBy("neighbourhood_name")
        .agg(
            F.count_if(day == 0).alias("latest_count"),
            exact_ratio(scaled_cov * DAYS_PER_WEEK, F.lit(scaled_var)).alias(
                "weekly_slope"
            ),
            exact_ratio(
                F.greatest(forecast_numerator, F.lit(0)),
                F.lit(n_snapshots * scaled_var),
            ).alias("forecast"),
        )
    )
