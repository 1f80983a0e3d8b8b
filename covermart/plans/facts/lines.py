"""Classifies products and their contracts into insurance lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from covermart import rules
from covermart.functions.flags import flags
from covermart.sources.catalog import Sources

LINE_COLUMNS = ("i_nonlife_ins", *rules.LINE_FLAGS, "leasing")


def get_product_lines(sources: Sources) -> DataFrame:
    """Return the line flags and traits of each product code. A code in two lines has two rows."""
    categories = sources.lookup(
        sources["product_category"].select(
            "prod_src_val",
            expr(f"src_syst_cd <=> {rules.INSURER_SYSTEM} AS insurer"),
            *flags(rules.LINE_FLAGS | rules.PRODUCT_TRAITS),
        )
    )
    # Only the insurer's rows set line flags. A code with no such rows keeps its traits but has no line.
    with_flags = categories.selectExpr(
        "prod_src_val",
        "insurer = max(insurer) OVER (PARTITION BY prod_src_val) AS decides",
        *(f"IF(insurer, {line}, 0) AS {line}" for line in rules.LINE_FLAGS),
        *(
            f"max({trait}) OVER (PARTITION BY prod_src_val) AS {trait}"
            for trait in rules.PRODUCT_TRAITS
        ),
    )
    return with_flags.filter("decides").drop("decides").distinct()


def with_product_lines(df: DataFrame, sources: Sources) -> DataFrame:
    """Join line flags on ``prod_src_val``, giving one row per line. All flags are 0 for an unmatched code."""
    joined = df.join(get_product_lines(sources), "prod_src_val", "left")
    return joined.selectExpr(
        *df.columns, *(f"coalesce({name}, 0) AS {name}" for name in LINE_COLUMNS)
    )
