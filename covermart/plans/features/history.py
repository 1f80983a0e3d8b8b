"""Features that combine the current month with the stored history of prior months.

Their formulas reference current-month features by name, and their measures aggregate the history.
Offsets are in calendar months, so a month with no row for a customer is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from covermart.functions.arithmetic import ratio_or_zero
from covermart.functions.dates import month_number
from covermart.operators.aggregates import (
    MAX,
    SUM,
    Feature,
    Measure,
    aggregate,
    name_measures,
)
from covermart.operators.partitions import reduce_by
from covermart.period import Period
from covermart.plans.features.definitions import LIFE_LINES, NONLIFE_LINES
from covermart.plans.features.layout import KEY_COLUMNS
from covermart.sources.schemas import COUNT, INT, TOTAL

QUARTER, YEAR = 3, 12
# Window length in months, including the current month, keyed by feature name suffix.
WINDOWS = {"q": QUARTER, "y": YEAR}

HELD_LIFE_COLUMNS = tuple(f"c_{line}_ins" for line in LIFE_LINES)
OPENED_LIFE_COLUMNS = tuple(f"c_opened_{line}_ins" for line in LIFE_LINES)
OPENED_NONLIFE_COLUMNS = tuple(f"c_opened_{line}_ins" for line in NONLIFE_LINES)
# History columns counted as opened life policies. The yearly window counts held regular-expenses cover.
STORED_OPENED_LIFE_COLUMNS = {
    "q": OPENED_LIFE_COLUMNS,
    "y": ("c_opened_risk_life_ins", "c_opened_invest_life_ins", "c_reg_expenses_ins"),
}


def stored_months(period: Period, window_months: int) -> str:
    """Return a SQL predicate selecting the prior months of a window that ends in the current month."""
    return f"month_id BETWEEN {period.month(1 - window_months)} AND {period.month(-1)}"


def change(period: Period) -> list[Feature]:
    """Define the month-over-month net increase in active policies and relative quarterly premium change."""
    prior_active = (Measure(MAX, "c_active_ins", f"month_id = {period.month(-1)}"),)
    prior_premium = (
        Measure(MAX, "sum_payment_year_ins", f"month_id = {period.month(-QUARTER)}"),
    )
    relative_change = (
        "coalesce(try_divide(double(sum_payment_year_ins - {0}), double({0})), 0)"
    )
    return [
        Feature("i_opened_ins", INT, "c_active_ins > coalesce({0}, 0)", prior_active),
        Feature(
            "c_opened_ins",
            COUNT,
            "greatest(c_active_ins - coalesce({0}, 0), 0)",
            prior_active,
        ),
        Feature(
            "rel_change_payment_year_ins_q", "double", relative_change, prior_premium
        ),
    ]


def trailing(period: Period) -> list[Feature]:
    """Define totals and flags over the trailing quarter and year."""
    sum_formula = "{column} + coalesce({{0}}, 0)"
    max_formula = "greatest({column}, coalesce({{0}}, 0))"
    # Denials in prior months are summed without a cap, so this "flag" can exceed 1.
    denied_formula = "greatest(least({column}, 1), coalesce({{0}}, 0))"
    rollups = [
        ("sum_payout_ins", "qy", TOTAL, sum_formula, SUM, "sum_payout_ins_m"),
        ("c_claim_ins", "qy", COUNT, sum_formula, SUM, "c_claim_ins_m"),
        (
            "i_claim_denied_ins",
            "qy",
            COUNT,
            denied_formula,
            SUM,
            "c_claim_denied_ins_m",
        ),
        ("i_work_travel_ins", "qy", INT, max_formula, MAX, "i_work_travel_ins"),
        ("i_reminder_ins", "qy", INT, max_formula, MAX, "i_reminder_ins_m"),
        ("i_owed_ins", "qy", INT, max_formula, MAX, "i_owed_ins_m"),
        (
            "sum_duration_travel_ins",
            "y",
            COUNT,
            sum_formula,
            SUM,
            "sum_duration_travel_ins",
        ),
    ]
    return [
        Feature(
            f"{prefix}_{suffix}",
            data_type,
            formula.format(column=column),
            (Measure(function, column, stored_months(period, WINDOWS[suffix])),),
        )
        for prefix, suffixes, data_type, formula, function, column in rollups
        for suffix in suffixes
    ]


def life_mix(period: Period) -> list[Feature]:
    """Define flags for life and non-life cover opened or held in the trailing quarter and year.

    Non-life cover is not stored by line, so it is inferred when the total count exceeds the life count.
    """
    held_life = CountComparison(HELD_LIFE_COLUMNS)
    held_nonlife = CountComparison(["c_active_ins"], HELD_LIFE_COLUMNS)
    opened_features, held_features = [], []
    for suffix, window_months in WINDOWS.items():
        month_filter = stored_months(period, window_months)
        opened_life_columns = STORED_OPENED_LIFE_COLUMNS[suffix]
        opened_nonlife = CountComparison(["c_opened_ins"], opened_life_columns)
        opened_features += [
            _current_or_history_flag(
                f"i_opened_life_ins_{suffix}",
                CountComparison(OPENED_LIFE_COLUMNS),
                CountComparison(opened_life_columns),
                month_filter,
            ),
            _current_or_history_flag(
                f"i_opened_nonlife_ins_{suffix}",
                CountComparison(OPENED_NONLIFE_COLUMNS),
                opened_nonlife,
                month_filter,
            ),
        ]
        held_features += [
            _current_or_history_flag(
                f"i_life_ins_{suffix}", held_life, held_life, month_filter
            ),
            _current_or_history_flag(
                f"i_nonlife_ins_{suffix}", held_nonlife, held_nonlife, month_filter
            ),
        ]
    return opened_features + held_features


@dataclass(frozen=True)
class CountComparison:
    """Predicate that the sum of the ``more`` columns exceeds the sum of the ``less`` columns (0 if none)."""

    more: Sequence[str]
    less: Sequence[str] = ()

    def sql(self, render_column: Callable[[str], str] = str) -> str:
        """Render the predicate as SQL, using ``render_column`` for each column's expression."""
        return f"{' + '.join(map(render_column, self.more))} > {' + '.join(map(render_column, self.less)) or 0}"


def _current_or_history_flag(
    name: str,
    current_check: CountComparison,
    history_check: CountComparison,
    month_filter: str,
) -> Feature:
    """Define a flag that is 1 if this month passes ``current_check`` or history sums pass ``history_check``."""
    columns = [*history_check.more, *history_check.less]
    sums = tuple(Measure(SUM, column, month_filter) for column in columns)
    history_sql = history_check.sql(lambda column: f"{{{columns.index(column)}}}")
    return Feature(name, INT, f"IF({current_check.sql()} OR {history_sql}, 1, 0)", sums)


FEATURE_GROUPS = (change, trailing, life_mix)


def deduplicate_history(history_df: DataFrame, by_month: bool = False) -> DataFrame:
    """Return one row per customer and month. Rows with the same key are assumed to be exact duplicates.

    Unlike ``distinct``, grouping by key lets Spark prune unused feature columns. Each partition holds all
    months for a bounded number of customers or, with ``by_month``, a key range within one or two months.
    """
    agg_exprs = [
        expr(f"max({name}) AS {name}")
        for name in history_df.columns
        if name not in KEY_COLUMNS
    ]
    partition_keys = KEY_COLUMNS if by_month else ["customerid"]
    return reduce_by(
        history_df,
        partition_keys,
        lambda df: df.groupBy(*KEY_COLUMNS).agg(*agg_exprs),
        by_month,
    )


def summarize_history(history_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Aggregate the measures for ``features`` by customer. ``history_df`` must already be deduplicated."""
    aliases = name_measures(features, "stored")
    month_filter = " OR ".join(dict.fromkeys(measure.where for measure in aliases))
    return aggregate(history_df.filter(month_filter), ["customerid"], aliases)


def build_history_expressions(features: Sequence[Feature]) -> dict[str, str]:
    """Return each feature's SQL over the current features and the summary for the same ``features``."""
    aliases = name_measures(features, "stored")
    return {feature.name: feature.sql(aliases) for feature in features}


def compute_rolling_features(history_df: DataFrame) -> DataFrame:
    """Compute quarterly and yearly rollups and changes for every customer and month in the history.

    Deduplication and the window functions share one shuffle by customer. Each window partition then
    holds at most one row per month, and the task count scales with the row count.
    """
    feature_columns = (
        "sum_payout_ins_m",
        "c_claim_ins_m",
        "i_owed_ins_m",
        "c_active_ins",
        "sum_payment_year_ins",
    )
    monthly_df = deduplicate_history(history_df.select(*KEY_COLUMNS, *feature_columns))
    monthly_df = monthly_df.withColumn("month", month_number("month_id")).filter(
        "month IS NOT NULL"
    )

    def build_window_expr(aggregate_sql: str, start_lag: int, end_lag: int) -> str:
        """Return SQL aggregating per customer from ``start_lag`` to ``end_lag`` months ago (0 if null)."""
        frame = f"RANGE BETWEEN {start_lag} PRECEDING AND {end_lag} PRECEDING"
        return f"coalesce({aggregate_sql} OVER (PARTITION BY customerid ORDER BY month {frame}), 0)"

    rollups = {
        "payout": ("sum(sum_payout_ins_m)", TOTAL),
        "claims": ("sum(c_claim_ins_m)", COUNT),
        "owed": ("max(IF(i_owed_ins_m = 1, 1, 0))", INT),
    }
    rolling_df = monthly_df.selectExpr(
        "customerid",
        "month_id",
        *(
            f"CAST({build_window_expr(aggregate_sql, window_months - 1, 0)} AS {data_type}) AS {prefix}_{suffix}"
            for prefix, (aggregate_sql, data_type) in rollups.items()
            for suffix, window_months in WINDOWS.items()
        ),
        f"greatest(coalesce(c_active_ins, 0) - {build_window_expr('max(c_active_ins)', 1, 1)}, 0) AS active_rise",
        "coalesce(sum_payment_year_ins, 0) AS premium",
        f"{build_window_expr('max(sum_payment_year_ins)', QUARTER, QUARTER)} AS earlier",
    )
    premium_change = ratio_or_zero(col("premium") - col("earlier"), col("earlier"))
    return rolling_df.withColumn("premium_change", premium_change).drop(
        "premium", "earlier"
    )
