"""Prices the travel cover bundled with payment cards and conforms it to the fact schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from covermart import rules
from covermart.functions.dates import valid_on
from covermart.functions.flags import label_flags
from covermart.operators.joins import spread_join
from covermart.operators.ranking import select_nth_smallest
from covermart.period import Period
from covermart.plans.facts.layout import conform_to_fact_schema
from covermart.sources.catalog import Sources


def get_service_intervals(sources: Sources, day: date) -> DataFrame:
    """Return the name, earliest start and latest end of each card's insurance services.

    The interval ignores gaps between versions; use ``card_cover_periods`` to see them.
    """
    product_names = (
        sources["product_name"].filter(valid_on(day)).select("prod_id", "prod_nm_cz")
    )
    with_named_parent = (
        sources["product_hierarchy"]
        .filter(valid_on(day))
        .join(product_names, "prod_id", "left_semi")
    )
    services = sources["product"].filter(
        col("prod_type_cd").isin(*rules.CARD_SERVICE_TYPES)
    )
    eligible_services = product_names.join(services, "prod_id", "left_semi").join(
        with_named_parent.selectExpr("child_prod_id AS prod_id"), "prod_id", "left_semi"
    )
    return (
        sources["card_service"]
        .join(sources.lookup(eligible_services), "prod_id")
        .groupBy("card_id", "prod_id", "prod_nm_cz")
        .agg(F.min("start_dt").alias("start_dt"), F.max("end_dt").alias("end_dt"))
    )


def infer_tier_prices(staged: DataFrame, period: Period) -> DataFrame:
    """Infer one ``price`` per ``tier`` from the instalments of the card policies sold in the month.

    No source contains a price list. The tiers have a known, fixed price order, so each is assigned
    the instalment at its rank.
    """
    card_policies = staged.filter(f"prod_src_val = '{rules.CARD_PRODUCT}'").filter(
        f"dt_start_ins BETWEEN DATE'{period.month_ago}' AND DATE'{period.as_of}'"
    )
    return select_nth_smallest(
        card_policies, "payment_value", rules.TIER_PRICE_POSITIONS
    ).toDF("tier", "price")


def get_card_covers(sources: Sources, period: Period) -> DataFrame:
    """Return one unpriced row for each of the month's cards and each service valid on the as-of date."""
    as_of_sql = f"DATE'{period.as_of}'"
    cards = sources["card"].filter(f"month_id = {period.month_id}")
    services = get_service_intervals(sources, period.as_of).filter(
        valid_on(period.as_of)
    )
    with_tier_flags = services.select("*", *label_flags("prod_nm_cz", rules.TIER_FLAGS))
    covers = spread_join(cards, with_tier_flags, "card_id")
    return covers.withColumn(
        "cont_acct", sources.numbers.constant(rules.CARD_NUMBER)
    ).selectExpr(
        "account_owner AS customerid",
        "cont_acct",
        f"'{rules.CARD_PRODUCT}' AS prod_src_val",
        "1 AS active",
        "1 AS i_nonlife_ins",
        "1 AS card_travel_ins",
        f"datediff({as_of_sql}, start_dt) AS days_from_agreement",
        f"datediff({as_of_sql}, start_dt) AS days_from_start",
        f"datediff(end_dt, {as_of_sql}) AS days_to_end",
        *rules.TIER_FLAGS,
        "prod_nm_cz AS tier",
        "prod_id_card",
    )


def price_covers(
    covers: DataFrame, sources: Sources, staged: DataFrame, period: Period
) -> DataFrame:
    """Add each cover's tier price as ``payment_year``. The lowest tier is free on some cards."""
    free_codes = sources["product_category"].filter(rules.FREE_COVER_CARD_CONDITION)
    free_products = sources["product"].join(free_codes, "prod_src_val", "left_semi")
    free_cards = sources.lookup(
        free_products.selectExpr("prod_id AS prod_id_card", "true AS free")
    )
    # Safe to broadcast: there is exactly one price row per tier defined in the rules.
    prices = broadcast(infer_tier_prices(staged, period))
    return (
        covers.join(free_cards, "prod_id_card", "left")
        .join(prices, "tier", "left")
        .selectExpr(
            *covers.columns,
            f"IF(free AND tier = '{rules.FREE_TIER}', 0, price) AS payment_year",
        )
    )


def build_card_facts(sources: Sources, staged: DataFrame, period: Period) -> DataFrame:
    """Return the priced card covers, conformed to the fact schema."""
    return conform_to_fact_schema(
        price_covers(get_card_covers(sources, period), sources, staged, period), period
    )
