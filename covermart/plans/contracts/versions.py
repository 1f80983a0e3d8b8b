"""Point-in-time reads of the versioned contract sources, one per group of contract attributes.

A multi-day read returns the versions valid on any of the days, with a ``day_bitmask_sql`` mask of which.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from covermart import rules
from covermart.functions.dates import day_bitmask_sql, holds_on, valid_on
from covermart.functions.flags import is_one_of
from covermart.operators.copies import join_counted
from covermart.operators.reshape import pivot_aggregates
from covermart.sources.catalog import Sources


def terms_as_of(sources: Sources, *days: date) -> DataFrame:
    """Return the signing, start and end dates of each valid version of a contract's terms."""
    return (
        sources["contract_terms"]
        .filter(valid_on(*days))
        .selectExpr(
            "cont_id",
            "cont_gen_sign_dt AS dt_negotiated_ins",
            "cont_gen_open_dt AS dt_start_ins",
            "cont_gen_matur_dt AS dt_end_ins",
            *day_bitmask_sql("terms", days),
        )
    )


def products_as_of(sources: Sources, *days: date) -> DataFrame:
    """Return the insurer's product code for each valid contract-product link, with ``copies``."""
    products = sources["product"].filter(f"src_syst_cd = {rules.INSURER_SYSTEM}")
    valid_versions = sources["contract_product"].filter(valid_on(*days))
    links = valid_versions.selectExpr(
        "cont_id", "prod_id", *day_bitmask_sql("product", days)
    )
    with_codes = join_counted(
        links, sources.lookup(products.select("prod_id", "prod_src_val")), "prod_id"
    )
    return with_codes.drop("prod_id")


def status_types_as_of(sources: Sources, *days: date) -> DataFrame:
    """Return the valid status descriptions, flagged ``active`` unless closed or unknown."""
    is_closed = is_one_of("cont_stat_type_ds", rules.CLOSED_STATUSES)
    return (
        sources["status_type"]
        .filter(valid_on(*days))
        .selectExpr(
            "cont_stat_type_cd",
            "cont_stat_type_ds AS status",
            f"IF(NOT {is_closed}, 1, 0) AS active",
            *day_bitmask_sql("status_type", days),
        )
    )


def statuses_as_of(sources: Sources, *days: date) -> DataFrame:
    """Return each valid contract status with its description, active flag and ``copies``."""
    versions = (
        sources["contract_status"]
        .filter(valid_on(*days))
        .selectExpr(
            "cont_id",
            "cont_stat_type_cd",
            "start_dt AS status_start",
            *day_bitmask_sql("status", days),
        )
    )
    with_descriptions = join_counted(
        versions,
        sources.lookup(status_types_as_of(sources, *days)),
        "cont_stat_type_cd",
    )
    return with_descriptions.selectExpr("cont_id", "* EXCEPT (cont_id)")


def measures_as_of(sources: Sources, *days: date) -> list[DataFrame]:
    """Return amount and date DataFrames, each with one row per contract and each measure's maximum valid value.

    They are kept separate so that Spark can prune a whole source when none of its columns is read.
    A multi-day read has one column per measure and day, named by ``measure_column_name``.
    """

    def build_max_aggregates(
        value_column: str, measure_codes: Mapping[str, int]
    ) -> Iterator[Column]:
        for day in days:
            codes_by_column = {
                measure_column_name(name, day, days): code
                for name, code in measure_codes.items()
            }
            value_expr = (
                f"IF({holds_on(day)}, {value_column}, NULL)"
                if len(days) > 1
                else value_column
            )
            yield from pivot_aggregates("max", value_expr, "meas_cd", codes_by_column)

    measure_sources = [
        ("contract_value", "cont_val_am", rules.AMOUNT_MEASURES),
        ("contract_date_history", "cont_dt_hist_dt", rules.DATE_MEASURES),
    ]
    return [
        sources[source_name]
        .filter(valid_on(*days))
        .filter(is_one_of("meas_cd", measure_codes.values()))
        .groupBy("cont_id")
        .agg(*build_max_aggregates(value_column, measure_codes))
        for source_name, value_column, measure_codes in measure_sources
    ]


def measure_column_name(name: str, day: date, days: Sequence[date]) -> str:
    """Return the column name that ``measures_as_of`` uses for a measure on one of its ``days``."""
    return f"{name}_{day:%Y%m%d}" if len(days) > 1 else name


def get_premium_versions(sources: Sources) -> DataFrame:
    """Return all versions of each contract's annual premium."""
    return (
        sources["contract_value"]
        .filter(f"meas_cd = {rules.PREMIUM_MEASURE}")
        .selectExpr("cont_id", "start_dt", "end_dt", "cont_val_am AS annual_premium")
    )


def get_in_term_intervals(sources: Sources) -> DataFrame:
    """Intersect the validity interval of each terms version with the contract term it defines."""
    return (
        sources["contract_terms"]
        .filter("start_dt < end_dt AND cont_gen_open_dt < cont_gen_matur_dt")
        .selectExpr(
            "cont_id",
            "greatest(start_dt, cont_gen_open_dt) AS start_dt",
            "least(end_dt, cont_gen_matur_dt) AS end_dt",
        )
    )


def get_warehouse_cancellations(sources: Sources) -> DataFrame:
    """Return the warehouse cancellation dates. They are unversioned, so they may be after the as-of date."""
    return (
        sources["contract_date_current"]
        .filter(f"meas_cd = {rules.CANCEL_MEASURE}")
        .selectExpr("cont_id", "cont_dt_actl_dt AS canceled")
    )
