"""Named queries that train and apply a model. Both propensity scores include the outcome, where known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermart.models.arrears import score_arrears
from covermart.models.lapse import TRAINING_DATES, score_lapses
from covermart.models.segments import segment_customers
from covermart.period import DEFAULT_PERIOD, Period
from covermart.sources.catalog import Sources


def lapse_propensity(
    spark: SparkSession,
    tables: str | Sources,
    period: Period = DEFAULT_PERIOD,
    training_dates: int = TRAINING_DATES,
) -> DataFrame:
    """Predict each active policy's probability of being cancelled within two months of the as-of date.

    The model is trained on the policies in force on ``training_dates`` earlier dates, two months apart.
    """
    return score_lapses(Sources.of(spark, tables), period, training_dates)


def arrears_propensity(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Predict each customer's probability of arrears in the last stored month, as of the month before."""
    return score_arrears(Sources.of(spark, tables)["history"], period.month(-2))


def customer_segments(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Cluster customers into five segments by their holdings in the last stored month."""
    return segment_customers(Sources.of(spark, tables)["history"], period.month(-1))
