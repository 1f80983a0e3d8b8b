"""Builds point-in-time snapshots of insurance contracts from the versioned warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from covermart import rules
from covermart.functions.dates import DAY_BITMASK_PREFIX
from covermart.operators.copies import COPIES
from covermart.operators.joins import JoinSide
from covermart.period import Period
from covermart.plans.contracts import versions
from covermart.plans.contracts.holders import join_holders
from covermart.sources.catalog import Sources
from covermart.sources.scratch import ScratchSpace

STAGING_SOURCES = (
    "party",
    "party_relation",
    "party_contract",
    "contract",
    "contract_relation",
    "contract_terms",
    "contract_product",
    "contract_status",
    "contract_date_current",
    "contract_value",
    "contract_date_history",
    "product",
    "status_type",
)
# Staged columns that are not used downstream.
UNUSED_COLUMNS = ("status", "dt_first_payment", "typ")


def stage_contracts(
    sources: Sources, period: Period, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return each contract's holder, number, product, status, dates and amounts, with ``copies``.

    Overlapping versions are all kept, so a contract has one row per combination of them. Cancelled
    contracts whose status start or end date precedes the horizon are excluded. A cancellation date is
    kept only if it precedes both the as-of date and the contract's end date.
    """
    return _snapshot_as_of(
        _join_contract_versions(sources, [period.as_of], scratch), period
    )


def _join_contract_versions(
    sources: Sources, days: Sequence[date], scratch: ScratchSpace | None
) -> DataFrame:
    """Return every combination of a contract's holders and versions that are valid on any of ``days``."""
    sources.validate(STAGING_SOURCES)
    join_sides = [
        JoinSide(versions.terms_as_of(sources, *days)),
        JoinSide(versions.products_as_of(sources, *days)),
        JoinSide(versions.statuses_as_of(sources, *days).drop("cont_stat_type_cd")),
        JoinSide(versions.get_warehouse_cancellations(sources), "left"),
        *(
            JoinSide(measures, "left", unique=True)
            for measures in versions.measures_as_of(sources, *days)
        ),
    ]
    return join_holders(sources, days, join_sides, scratch)


def _snapshot_as_of(joined_versions: DataFrame, period: Period) -> DataFrame:
    """Build staged contracts from joined versions that are valid on the as-of date."""
    day = period.as_of
    is_before_horizon = f"least(status_start, dt_end_ins) < DATE'{period.horizon}'"
    in_scope = joined_versions.filter(
        f"NOT (status <=> '{rules.CANCELLED_STATUS}' AND {is_before_horizon})"
    )
    return in_scope.selectExpr(
        f"DATE'{day}' AS insert_dt",
        "customerid",
        "cont_id",
        "cont_acct",
        "prod_src_val",
        "active",
        "status",
        f"IF(canceled < DATE'{day}' AND canceled < dt_end_ins, canceled, NULL) AS dt_canceled_ins",
        "dt_negotiated_ins",
        "dt_start_ins",
        "dt_end_ins",
        "payment_value",
        "insurance_premium",
        "coalesce(capital_value, 0) AS capital_value",
        "dt_first_payment",
        "typ",
        COPIES,
    )


def stage_core_contracts(
    sources: Sources, period: Period, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Stage contracts for materialization, dropping the columns that are not used downstream."""
    return stage_contracts(sources, period, scratch).drop(*UNUSED_COLUMNS)


def materialize_core_contracts(
    sources: Sources, periods: Sequence[Period], scratch: ScratchSpace
) -> list[DataFrame]:
    """Materialize ``stage_core_contracts`` for each period in a single pass over the warehouse.

    A version that spans several periods is joined once. Versions with no as-of date in common are
    filtered out only after the join, so keep the number of periods small.
    """
    days = sorted({period.as_of for period in periods})
    if len(days) == 1:
        return [
            scratch.store(stage_core_contracts(sources, period, scratch), "staged")
            for period in periods
        ]
    joined_versions = _join_contract_versions(sources, days, scratch)
    bitmask_columns = [
        name for name in joined_versions.columns if name.startswith(DAY_BITMASK_PREFIX)
    ]
    overlapping = joined_versions.selectExpr(
        "*", f"{' & '.join(bitmask_columns)} AS days"
    ).filter("days != 0")
    materialized = scratch.store(overlapping.drop(*bitmask_columns), "staged")

    def build_snapshot(period: Period) -> DataFrame:
        measures = rules.AMOUNT_MEASURES | rules.DATE_MEASURES
        measure_columns = {
            name: col(versions.measure_column_name(name, period.as_of, days))
            for name in measures
        }
        valid_versions = materialized.filter(
            f"getbit(days, {days.index(period.as_of)}) = 1"
        ).withColumns(measure_columns)
        return _snapshot_as_of(valid_versions, period).drop(*UNUSED_COLUMNS)

    return list(map(build_snapshot, periods))


def in_force(day: date) -> Column:
    """Return a predicate for staged contracts that are active, started, and neither ended nor cancelled."""
    return expr(
        f"active = 1 AND dt_start_ins <= DATE'{day}' AND dt_end_ins > DATE'{day}'"
        f" AND (dt_canceled_ins IS NULL OR dt_canceled_ins > DATE'{day}')"
    )
