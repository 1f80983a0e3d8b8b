"""Features for customers insured under another party's life policy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from covermart.operators.joins import spread_join
from covermart.operators.reshape import union_all
from covermart.plans.contracts.staging import in_force
from covermart.plans.identity.links import get_company_payers, get_national_id_links
from covermart.sources.catalog import Sources

# SQL for each feature, applied after the role flags are left-joined to the customers.
ROLE_EXPRESSIONS = {
    name: f"coalesce({name}, 0) AS {name}"
    for name in ("i_key_employee_ins", "i_life_assured_ins")
}


def build_life_role_flags(
    sources: Sources, staged: DataFrame, as_of: date
) -> DataFrame:
    """Flag customers who are life-assured on an in-force policy, and as key employees if a company pays."""
    in_force_contracts = staged.filter(in_force(as_of))
    flag_rows = union_all(
        [
            in_force_contracts.selectExpr(
                "cont_acct AS cpz", "true AS in_force", "0 AS company_paid"
            ),
            get_company_payers(sources).selectExpr(
                "cpz", "false AS in_force", "1 AS company_paid"
            ),
        ]
    )
    contract_flags = flag_rows.groupBy("cpz").agg(
        expr("any(in_force) AS in_force"), expr("max(company_paid) AS company_paid")
    )
    return (
        spread_join(
            get_national_id_links(sources, as_of),
            contract_flags.filter("in_force"),
            "cpz",
        )
        .groupBy("customerid")
        .agg(
            expr("max(company_paid) AS i_key_employee_ins"),
            expr("1 AS i_life_assured_ins"),
        )
    )
