"""Scores active policies by their probability of being cancelled within two months.

The warehouse is versioned, so it supports point-in-time reads. Training examples are the policies
in force on earlier snapshot dates, with features built from the data known then. Their outcome windows
end on or before the as-of date, so no later information can leak into a score.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from covermart import rules
from covermart.functions.dates import parse_compact_date
from covermart.functions.flags import is_one_of
from covermart.models.logistic import fit_scorecard
from covermart.operators.joins import spread_join
from covermart.operators.reshape import union_all
from covermart.period import Period, add_months_eom
from covermart.plans.contracts.staging import in_force, stage_contracts
from covermart.plans.contracts.versions import get_warehouse_cancellations
from covermart.plans.facts.events import is_denied
from covermart.sources.catalog import Sources
from covermart.sources.scratch import store

OUTCOME_MONTHS = 2
# Limits the training set size: the model trains on all policies in force on this many earlier dates.
TRAINING_DATES = 2

# Risk signals counted per contract number, as (event filter, lookback window in days).
RISK_SIGNALS = {
    "reminders": ("is_reminder", 90),
    "recent_reminders": ("is_reminder", 60),
    "escalations": (is_one_of("typ_upom", rules.ESCALATED_REMINDERS), 90),
    "denials": ("NOT is_reminder", 90),
}

_YEARS_HELD = "floor(months_between(seen_on, began) / 12)"
INPUTS = {
    "reminders": "ln(1 + reminders)",
    "recent_reminders": "ln(1 + recent_reminders)",
    "reminded_again": "reminders > 1",
    "escalated": "escalations > 0",
    "claim_denied": "denials > 0",
    "ends_in_window": "ends <= window_end",
    "just_started": "datediff(seen_on, began) <= 30",
    "anniversary_in_window": f"floor(months_between(window_end, began) / 12) > {_YEARS_HELD}",
    "years_held": f"ln(1 + {_YEARS_HELD})",
}


def score_lapses(
    sources: Sources, period: Period, training_dates: int = TRAINING_DATES
) -> DataFrame:
    """Return ``cont_id``, ``score`` and the subsequent ``lapsed`` outcome for each active policy.

    The model is fitted on ``training_dates`` earlier dates, two months apart. Each adds a staging run.
    """
    if training_dates < 1:
        raise ValueError("the lapse model needs at least one training date")
    periods = [
        period.shifted(-OUTCOME_MONTHS * step) for step in range(training_dates + 1)
    ]
    observations = store(_observations(sources, periods), "lapse_observations")
    scorecard = fit_scorecard(
        observations.filter(col("window_end") <= period.as_of), INPUTS, "lapsed"
    )
    scoring_df = observations.filter(col("seen_on") == period.as_of)
    return scoring_df.select(
        "cont_id", scorecard.probability().alias("score"), "lapsed"
    )


def _observations(sources: Sources, periods: Sequence[Period]) -> DataFrame:
    """Build one row per period and active policy. ``step`` is the index into ``periods``, newest first."""
    as_of_dates = [period.as_of for period in periods]
    window_ends = [add_months_eom(as_of_dates[0], OUTCOME_MONTHS), *as_of_dates[:-1]]
    active_policies = union_all(
        staged.filter(in_force(as_of_dates[step])).selectExpr(
            "*", "cont_acct AS cpz", f"{step} AS step"
        )
        for step, staged in enumerate(
            stage_contracts(sources, period) for period in periods
        )
    )
    with_signals = spread_join(
        active_policies, _count_risk_signals(sources, as_of_dates), "cpz", "left"
    )
    return (
        union_all([with_signals, _lapses(sources, as_of_dates, window_ends)])
        .groupBy("cont_id", "step")
        .agg(
            expr("min(dt_start_ins) AS began"),
            expr("max(dt_end_ins) AS ends"),
            expr("coalesce(max(lapsed), 0) AS lapsed"),
            *(expr(f"max({signal}[step]) AS {signal}") for signal in RISK_SIGNALS),
        )
        .filter("began IS NOT NULL")
        .withColumns(
            {
                "seen_on": get(lit(as_of_dates), "step"),
                "window_end": get(lit(window_ends), "step"),
            }
        )
    )


def _lapses(
    sources: Sources, as_of_dates: Sequence[date], window_ends: Sequence[date]
) -> DataFrame:
    """Return cancelled contracts with the ``step`` whose outcome window contains the cancellation date."""
    when_clauses = " ".join(
        f"WHEN canceled > DATE'{as_of}' AND canceled <= DATE'{end}' THEN {step}"
        for step, (as_of, end) in enumerate(zip(as_of_dates, window_ends))
    )
    lapses = get_warehouse_cancellations(sources).selectExpr(
        "cont_id", f"CASE {when_clauses} END AS step"
    )
    return lapses.filter("step IS NOT NULL").withColumn("lapsed", lit(1))


def _count_risk_signals(sources: Sources, as_of_dates: Sequence[date]) -> DataFrame:
    """Count each risk signal per contract number, as an array with one point-in-time count per date."""

    def to_events(df: DataFrame, date_col: str, is_reminder: bool) -> DataFrame:
        return df.withColumns(
            {"dated": parse_compact_date(date_col), "is_reminder": lit(is_reminder)}
        )

    def lookback_filter(as_of: date, lookback: int) -> str:
        return f"load_dt <= DATE'{as_of}' AND datediff(DATE'{as_of}', dated) BETWEEN 0 AND {lookback - 1}"

    def count_exprs(event: str, lookback: int) -> str:
        return ", ".join(
            f"count_if({event} AND {lookback_filter(as_of, lookback)})"
            for as_of in as_of_dates
        )

    reminders = to_events(sources["reminder"], "d_tlac_upom", is_reminder=True)
    denials = to_events(
        sources["claim"].filter(is_denied()), "d_revidacie", is_reminder=False
    )
    total_lookback = (max(as_of_dates) - min(as_of_dates)).days + max(
        days for _, days in RISK_SIGNALS.values()
    )
    return (
        union_all([reminders, denials])
        .filter(lookback_filter(max(as_of_dates), total_lookback))
        .groupBy("cpz")
        .agg(
            *(
                expr(f"array({count_exprs(*rule)}) AS {signal}")
                for signal, rule in RISK_SIGNALS.items()
            )
        )
    )
