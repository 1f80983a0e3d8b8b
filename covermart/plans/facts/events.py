"""Claims and payment reminders from the last month, keyed by contract number."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from covermart import rules
from covermart.functions.dates import parse_compact_date, compact_date_between
from covermart.functions.flags import flag, label_flags
from covermart.period import Period
from covermart.sources.catalog import Sources


def _in_last_month(column: str, period: Period) -> Column:
    return compact_date_between(
        column, period.month_ago + timedelta(days=1), period.as_of
    )


def with_claim_dates(claims: DataFrame) -> DataFrame:
    """Add the parsed ``occurred`` and ``reviewed`` date columns to claims."""
    date_columns = {
        "occurred": parse_compact_date("d_vzniku_pu"),
        "reviewed": parse_compact_date("d_revidacie"),
    }
    return claims.withColumns(date_columns)


def is_denied() -> Column:
    """Return a predicate for claims that were denied or settled with a payout of exactly zero."""
    return (col("likvidny") == rules.DENIED_OUTCOME) | expr("plnenie = 0")


def get_monthly_reminders(sources: Sources, period: Period) -> DataFrame:
    """Return reminders printed in the last month. Those with a null type keep ``sum_owed`` but are not flagged."""
    return (
        sources["reminder"]
        .filter(_in_last_month("d_tlac_upom", period))
        .select(
            "cpz",
            parse_compact_date("d_tlac_upom").alias("printed"),
            flag("typ_upom IS NOT NULL").alias("reminder"),
            expr("coalesce(dlzne_poistne, 0) AS sum_owed"),
        )
    )


def get_monthly_claims(sources: Sources, period: Period) -> DataFrame:
    """Return claims that both occurred and were reviewed in the last month, with outcome and type flags.

    A claim reviewed in a later month than it occurred is counted in neither month; the ``uncounted_claims``
    audit measures this gap. The report date range also includes the day before the month starts.
    """
    is_in_period = _in_last_month("d_vzniku_pu", period) & _in_last_month(
        "d_revidacie", period
    )
    days_since_review = f"datediff(DATE'{period.as_of}', reviewed)"
    return with_claim_dates(sources["claim"].filter(is_in_period)).select(
        "cpz",
        "occurred",
        "reviewed",
        expr(f"IF(plnenie > 0, {days_since_review}, {period.cap}) AS days_from_payout"),
        flag(
            compact_date_between("dat_hlasenia_pu", period.month_ago, period.as_of)
        ).alias("hlasenie_pu"),
        expr("1 AS vznik_pu"),
        expr("1 AS revidacia_pu"),
        expr("coalesce(plnenie, 0) AS plnenie_pu"),
        flag(is_denied()).alias("nelikvidna_pu"),
        *label_flags("typ_pu_popis", rules.CLAIM_TYPE_FLAGS),
    )
