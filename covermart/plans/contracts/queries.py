"""Named queries on the warehouse: holders, numbers, statuses, measures, staged and reconciled contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermart.operators.copies import explode_copies, explode_copies_locally
from covermart.period import DEFAULT_PERIOD, Period
from covermart.plans.contracts import holders, versions
from covermart.plans.contracts.chains import find_root_contracts
from covermart.plans.contracts.reconciliation import reconcile_contracts
from covermart.plans.contracts.staging import stage_contracts
from covermart.sources.catalog import Sources
from covermart.sources.scratch import ScratchSpace


def party_customers(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the insurer's parties mapped to their bank customers."""
    return holders.get_insurer_parties(Sources.of(spark, tables), period.as_of)


def contract_numbers(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Return the child contract numbers of each parent contract."""
    return holders.get_child_contract_numbers(Sources.of(spark, tables))


def normalized_numbers(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Return each contract's number, both as stored and normalized to the feed format."""
    return holders.get_warehouse_numbers(Sources.of(spark, tables))


def contract_holders(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each insurance contract's holders and the contract number used in the feeds."""
    return explode_copies(
        holders.get_contract_holders(Sources.of(spark, tables), period.as_of)
    )


def contract_status_flags(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each contract's status and active flag on the as-of date."""
    return explode_copies_locally(
        versions.statuses_as_of(Sources.of(spark, tables), period.as_of)
    )


def contract_measures(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each insurance contract's instalment, premium, capital, first payment date and entry date."""
    sources = Sources.of(spark, tables)
    contracts = holders.get_insurance_contracts(sources).select("cont_id")
    amounts, dates = versions.measures_as_of(sources, period.as_of)
    return contracts.join(amounts, "cont_id", "left").join(dates, "cont_id", "left")


def staged_contracts(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return a snapshot of the warehouse's insurance contracts on the as-of date."""
    return explode_copies(stage_contracts(Sources.of(spark, tables), period))


def reconciled_contracts(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return staged contracts with missing cancellation dates filled from the insurer's feeds."""
    return explode_copies(reconcile_contracts(Sources.of(spark, tables), period))


def contract_chain_roots(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Return the root contract of each renewal or child contract, at any depth."""
    return find_root_contracts(Sources.of(spark, tables), ScratchSpace(spark))
