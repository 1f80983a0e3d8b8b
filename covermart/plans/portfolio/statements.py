"""Plain SQL for the report that compares staged contracts between two as-of dates."""

from covermart.period import DEFAULT_PERIOD
from covermart.plain_sql import build_statement

_HOLDINGS_SQL = """
SELECT cont_id, customerid, max(active) AS active, max(insurance_premium) AS premium FROM ({}) GROUP BY ALL
"""

CHANGED_CONTRACTS_SQL = f"""
SELECT cont_id, customerid,
       CASE WHEN earlier.cont_id IS NULL THEN 'added'
            WHEN later.cont_id IS NULL THEN 'removed'
            WHEN earlier.active <> later.active THEN 'status'
            ELSE 'premium' END AS change_type,
       earlier.active AS old_active, later.active AS new_active,
       earlier.premium AS old_premium, later.premium AS new_premium
FROM ({_HOLDINGS_SQL.format(build_statement("staged_contracts", DEFAULT_PERIOD.shifted(-1)))}) earlier
FULL JOIN ({_HOLDINGS_SQL.format(build_statement("staged_contracts"))}) later USING (cont_id, customerid)
WHERE earlier.active IS DISTINCT FROM later.active OR earlier.premium IS DISTINCT FROM later.premium
"""
