"""Column expressions shared by the operators; all are JVM-side built-ins."""

from tripline.functions.dates import utc_date, utc_date_parts, utc_hour
from tripline.functions.numbers import exact_mean_2dp, exact_sum_2dp, ratio_pct_2dp

__all__ = [
    "utc_date", "utc_date_parts", "utc_hour",
    "exact_mean_2dp", "exact_sum_2dp", "ratio_pct_2dp",
]
