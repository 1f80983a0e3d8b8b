"""Predicts each customer's probability of premium arrears next month, using only stored features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead

from covermart.functions.dates import month_number
from covermart.functions.flags import flag
from covermart.models.logistic import fit_scorecard
from covermart.period import shift_month
from covermart.sources.scratch import store

INPUTS = {
    "months_owing": "ln(1 + months_owing)",
    "months_reminded": "ln(1 + months_reminded)",
    "months_seen": "ln(months_seen)",
    "insured": "c_active_ins > 0",
    "policies": "ln(1 + greatest(c_active_ins, 0))",
}


def score_arrears(history: DataFrame, month_id: int) -> DataFrame:
    """Return the arrears ``score`` and actual ``owed_next`` outcome for each customer in ``month_id``.

    Each earlier customer-month is a training example, with features computed through that month and a
    label from the following month. The month after ``month_id`` is only used to populate ``owed_next``.
    """
    customer_months = (
        history.filter(col("month_id") <= shift_month(month_id, 1))
        .select(
            "customerid", "month_id", "c_active_ins", "i_owed_ins_m", "i_reminder_ins_m"
        )
        .distinct()
        .withColumn("month", month_number("month_id"))
    )
    # After deduplication each customer has one row per month, which bounds the window partition size.
    customer_window = Window.partitionBy("customerid").orderBy("month_id")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_month_owing = lead(expr("IF(i_owed_ins_m = 1, month, NULL)")).over(
        customer_window
    )
    features = customer_months.select(
        "customerid",
        "month_id",
        "c_active_ins",
        count("*").over(cumulative_window).alias("months_seen"),
        F.sum(flag("i_owed_ins_m = 1")).over(cumulative_window).alias("months_owing"),
        F.sum(flag("i_reminder_ins_m = 1"))
        .over(cumulative_window)
        .alias("months_reminded"),
        flag(next_month_owing == col("month") + 1).alias("owed_next"),
    )
    observations = store(
        features.filter(col("month_id") <= month_id), "arrears_observations"
    )
    scorecard = fit_scorecard(
        observations.filter(col("month_id") < month_id), INPUTS, "owed_next"
    )
    scoring_set = observations.filter(col("month_id") == month_id)
    return scoring_set.select(
        "customerid", scorecard.probability().alias("score"), "owed_next"
    )
