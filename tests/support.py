"""Helpers for building small synthetic source tables and comparing results with reference SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from covermart.sources.schemas import SCHEMAS, SOURCES_BY_TABLE, table_columns

ALWAYS_VALID = {"start_dt": "2000-01-01", "end_dt": "2999-12-31"}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def _coerce_value(value, dtype: str):
    if dtype == "date" and isinstance(value, str):
        return date.fromisoformat(value)
    return (
        Decimal(str(value))
        if value is not None and dtype.startswith("decimal")
        else value
    )


def make_arrow_table(rows: list[dict], columns: dict[str, str]) -> pa.Table:
    return pa.table(
        {
            name: pa.array(
                [_coerce_value(row.get(name), dtype) for row in rows],
                ARROW_TYPES[dtype],
            )
            for name, dtype in columns.items()
        }
    )


def make_df(spark: SparkSession, rows, **columns: str) -> DataFrame:
    """Create a DataFrame from tuples with the given column names and types."""
    return spark.createDataFrame(
        make_arrow_table([dict(zip(columns, row)) for row in rows], columns)
    )


def row_multiset(rows: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect()))


class Tables:
    """Build rows for the twelve source tables. Versioned rows default to the ``ALWAYS_VALID`` interval."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self._ids = count(1_000)

    def add(self, source: str, times: int = 1, **values) -> None:
        schema = SCHEMAS[source]
        assert values.keys() <= schema.columns.keys(), values
        defaults = {"src_name": source, "load_dt": "2025-04-30"} | (
            ALWAYS_VALID if schema.versioned else {}
        )
        self.rows[schema.table] += [defaults | values] * times

    def product(
        self, code: int, level2: int, level3: int, level4: int | None = None
    ) -> None:
        self.add("product", prod_id=code, prod_src_val=str(code), src_syst_cd=790)
        levels = {
            "lvl2_category": level2,
            "lvl3_category": level3,
            "lvl4_category": level4,
        }
        insurer_fields = {"src_syst_cd": 790, "src_syst_dsc": "INSURANCE"}
        self.add("product_category", prod_src_val=str(code), **insurer_fields, **levels)

    def party(self, customer_id: int, source_system: int = 790) -> int:
        party_id = next(self._ids)
        self.add(
            "party", party_id=party_id, src_syst_cd=source_system, party_subtp_cd=0
        )
        self.add(
            "party_relation",
            party_id=customer_id,
            child_party_id=party_id,
            party_rltd_rsn_cd=4,
        )
        return party_id

    def policy(
        self,
        customer_id: int,
        product: int,
        start: str = "2024-01-01",
        end: str | None = "2026-01-01",
        premium: float | None = 100,
        instalment: float | None = 100,
        status: int = 1,
        status_since: str = "2024-01-01",
        canceled: str | None = None,
        number: str | None = None,
        times: int = 1,
    ) -> str:
        """Add a contract and ``times`` copies of each child row, and return the contract number."""
        contract_id = next(self._ids)
        number = number or f"{contract_id:010}"
        self.add(
            "contract",
            cont_id=contract_id,
            cont_acct=number,
            src_syst_cd=790,
            cont_type_cd=3,
        )
        terms = dict(
            cont_gen_sign_dt="2010-01-01", cont_gen_open_dt=start, cont_gen_matur_dt=end
        )
        child_rows = [
            (
                "party_contract",
                dict(party_id=self.party(customer_id), party_role_cd=168),
            ),
            ("contract_terms", terms),
            ("contract_product", dict(prod_id=product)),
            ("contract_status", dict(cont_stat_type_cd=status, start_dt=status_since)),
            ("contract_value", dict(meas_cd=30655, cont_val_am=premium)),
            ("contract_value", dict(meas_cd=30654, cont_val_am=instalment)),
        ]
        if canceled:
            child_rows.append(
                ("contract_date_current", dict(meas_cd=8016, cont_dt_actl_dt=canceled))
            )
        for source, values in child_rows:
            self.add(source, times, cont_id=contract_id, **values)
        return number

    def write(self, folder: Path) -> str:
        folder.mkdir(parents=True, exist_ok=True)
        for table in SOURCES_BY_TABLE:
            pq.write_table(
                make_arrow_table(self.rows[table], table_columns(table)),
                folder / f"{table}.parquet",
            )
        return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> int:
    """Assert that ``result`` matches the output of ``sql``, including duplicates, and return the row count."""
    connection = connect_duckdb(folder)
    connection.register("actual", result.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    # Add an epsilon so that doubles on a rounding midpoint round the same way on both sides.
    columns = ", ".join(
        f'round("{name}"::DOUBLE + 1e-9, 6)' if dtype == "double" else f'"{name}"'
        for name, dtype in result.dtypes
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff_sql = (
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        )
        unmatched = connection.sql(diff_sql).fetchall()
        assert (
            not unmatched
        ), f"{len(unmatched)} {left} rows are not {right}: {result.columns} {unmatched[:3]}"
    return connection.sql("SELECT count(*) FROM actual").fetchall()[0][0]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override the Spark session configuration for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text: the final plan if ``rows`` was collected, otherwise the initial plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
