"""Travel and property policy details from the insurer's feeds, keyed by contract number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from covermart import rules
from covermart.functions.flags import is_one_of, label_flags
from covermart.functions.identifiers import age_from_id
from covermart.operators.copies import COPIES, join_counted
from covermart.operators.reshape import pivot_aggregates
from covermart.sources.catalog import Sources


def build_travel_flags(travel_detail: DataFrame) -> DataFrame:
    """Derive the territory, risk and tier flags and the luggage cover amount for each travel detail row."""
    return travel_detail.select(
        "cpz",
        *label_flags("ins_territory", rules.TERRITORY_FLAGS),
        *label_flags("risk_type", rules.RISK_FLAGS),
        expr("coalesce(luggage_ins_amt, 0) AS travel_ins_luggage_amt"),
        *label_flags("variant", rules.VARIANT_FLAGS),
    )


def count_insured(sources: Sources, year: int) -> DataFrame:
    """Count insured travellers per contract number, in total and by age band.

    Children require a full-length national ID; seniors require only an ID from which an age can be derived.
    """
    is_child = (
        f"length(kod_rc) = {rules.CHILD_ID_LENGTH} AND age < {rules.ADULT_FROM_AGE}"
    )
    age_bands = {
        "num_insured": "true",
        "num_insured_children": is_child,
        "num_insured_small_children": f"{is_child} AND age < {rules.TEEN_FROM_AGE}",
        "num_insured_teen_children": f"{is_child} AND age >= {rules.TEEN_FROM_AGE}",
        "num_insured_senior": f"age > {rules.SENIOR_ABOVE_AGE}",
    }
    return (
        sources["travel_person"]
        .filter(col("osobavztah") == rules.INSURED_ROLE)
        .withColumn("age", age_from_id("kod_rc", year))
        .groupBy("cpz")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in age_bands.items()
            )
        )
    )


def join_property_regions(sources: Sources) -> DataFrame:
    """Join property detail rows to each ``region`` that their postcode maps to, with ``copies``.

    A postcode can span municipalities and regions. The region is null if either lookup has no match.
    """
    postcodes = sources["postcode"].selectExpr(
        "zip AS region_ins_reality", "code_municipality"
    )
    regions = sources["municipality"].selectExpr(
        "kod_obce AS code_municipality", "nazov_oblasti AS region"
    )
    with_municipality = join_counted(
        sources["property_detail"],
        sources.lookup(postcodes),
        "region_ins_reality",
        "left",
    )
    return join_counted(
        with_municipality, sources.lookup(regions), "code_municipality", "left"
    )


def build_property_flags(sources: Sources) -> DataFrame:
    """Derive the type, liability, pool and region flags for each insured property, with ``copies``."""
    return join_property_regions(sources).select(
        "cpz",
        *label_flags("house_ins_type", rules.PROPERTY_TYPE_FLAGS),
        expr("coalesce(flg_liability, 0) AS flg_liability"),
        expr("coalesce(flg_pool, 0) AS flg_pool"),
        *label_flags("region", rules.REGION_FLAGS),
        COPIES,
    )


def pivot_areas_by_type(sources: Sources) -> DataFrame:
    """Pivot total square metres per contract number into one column per area type; missing types are null."""
    return (
        sources["property_area"]
        .groupBy("cpz")
        .agg(*pivot_aggregates("sum", "m2", "popis", rules.AREA_LABELS))
    )


def sum_areas_by_group(sources: Sources) -> DataFrame:
    """Sum square metres per contract number for household cover, the house, and the house plus buildings."""
    area_groups = {
        "household_area": rules.HOUSEHOLD_AREAS,
        "house_area": rules.HOUSE_AREAS,
        "built_area": rules.BUILDING_AREAS + rules.HOUSE_AREAS,
    }
    conditions = {
        name: is_one_of("popis", map(rules.AREA_LABELS.get, areas))
        for name, areas in area_groups.items()
    }
    sum_exprs = (
        expr(f"coalesce(sum(m2) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in conditions.items()
    )
    return sources["property_area"].groupBy("cpz").agg(*sum_exprs)
