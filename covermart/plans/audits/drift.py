"""Monthly profiles of the stored features, for detecting broken runs and data drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from covermart.plans.features.layout import KEY_COLUMNS
from covermart.sources.schemas import AMOUNT

PERCENTILES = (10, 50, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def profile_features(history: DataFrame) -> DataFrame:
    """Compute non-null, null and non-zero counts, plus min, max and mean, per month and feature.

    All features are computed in a single aggregation, and only the monthly results are unpivoted.
    """

    def build_profile_expr(name: str) -> str:
        return f"""struct(
            '{name}' AS feature,
            count({name}) AS filled,
            count(*) - count({name}) AS missing,
            count_if({name} != 0) AS nonzero,
            min(double({name})) AS min_value,
            max(double({name})) AS max_value,
            try_divide(sum(double({name})), count({name})) AS mean_value)"""

    feature_cols = [name for name in history.columns if name not in KEY_COLUMNS]
    profiles = expr(
        f"array({', '.join(map(build_profile_expr, feature_cols))}) AS profiles"
    )
    return (
        history.distinct()
        .groupBy("month_id")
        .agg(profiles)
        .selectExpr("month_id", "inline(profiles)")
    )


def premium_quantiles(history: DataFrame) -> DataFrame:
    """Compute the number of paying customers and approximate premium quantiles per month."""
    paying_customers = history.filter("sum_payment_year_ins > 0").selectExpr(
        *KEY_COLUMNS, f"CAST(sum_payment_year_ins AS {AMOUNT}) AS premium"
    )
    quantiles = percentile_approx(
        "premium", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    percentile_exprs = (
        f"quantiles[{i}] AS p{percentile}" for i, percentile in enumerate(PERCENTILES)
    )
    return (
        paying_customers.distinct()
        .groupBy("month_id")
        .agg(count("*").alias("customers"), quantiles.alias("quantiles"))
        .selectExpr("month_id", "customers", *percentile_exprs)
    )
