"""Maps source names to stored tables or DataFrames and enforces their declared schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cache, cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from covermart.functions.flags import is_one_of
from covermart.functions.identifiers import normalize_number
from covermart.operators.copies import collapse
from covermart.operators.reshape import union_all
from covermart.protection.tokens import NoOpTokenizer, Tokenizer
from covermart.sources.schemas import (
    CODE_BOOK_SOURCES,
    DATED_FEEDS,
    SCHEMAS,
    SOURCE_COLUMN,
    SOURCES_BY_TABLE,
    source_columns,
    table_columns,
)

# Maximum code book row count for a broadcast join.
BROADCAST_ROW_LIMIT = 200_000


class SourceError(ValueError):
    """Raised when a source's table or one of its columns is missing."""


def get_table_path(folder: str, table: str, file_format: str = "parquet") -> str:
    """Return the path of a table in ``folder``. It may be a single file or a directory."""
    return f"{str(folder).rstrip('/')}/{table}.{file_format}"


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], owner: str
) -> DataFrame:
    """Select ``columns`` and cast them to their declared types, matching names case-insensitively."""
    if dict(df.dtypes) == columns:
        return df
    actual_names = {name.lower(): name for name in df.columns}
    missing = [name for name in columns if name not in actual_names]
    if missing:
        raise SourceError(f"{owner} lacks the column(s) {', '.join(missing)}")
    cast_exprs = (
        f"CAST(`{actual_names[name]}` AS {dtype}) AS {name}"
        for name, dtype in columns.items()
    )
    return df.selectExpr(*cast_exprs)


class Sources:
    """Catalog of a run's inputs, accessed by name: ``sources["contract_terms"]``.

    Tables are loaded lazily, so a query needs only the tables that it reads. ``numbers`` is the
    tokenizer that matches how the tables store contract numbers: as plaintext or as tokens.
    """

    def __init__(
        self,
        table: Callable[[str], DataFrame],
        source_dfs: Mapping[str, DataFrame],
        tokenizer: NoOpTokenizer | Tokenizer = NoOpTokenizer(),
    ) -> None:
        unknown = sorted(source_dfs.keys() - SCHEMAS.keys())
        if unknown:
            raise SourceError(f"there is no source named {', '.join(unknown)}")
        self.numbers = tokenizer
        self._table = table
        self._frames = dict(source_dfs)
        self._bound: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, read_table: Callable[[str], DataFrame]) -> Sources:
        """Create sources from the twelve stored tables, using ``read_table`` to read each by name."""

        @cache
        def load_table(name: str) -> DataFrame:
            try:
                return conform_to_schema(
                    read_table(name), table_columns(name), f"table {name}"
                )
            except AnalysisException as error:
                raise SourceError(
                    f"table {name} cannot be read: {str(error).splitlines()[0]}"
                ) from error

        return cls(load_table, {})

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Sources:
        """Create sources from ``<folder>/<table>.<file_format>``. The format must be self-describing."""

        def read_table(name: str) -> DataFrame:
            return spark.read.load(
                get_table_path(folder, name, file_format), file_format
            )

        return cls.from_tables(read_table)

    @classmethod
    def of(cls, spark: SparkSession, tables: str | Sources) -> Sources:
        """Resolve a named query's input: an existing ``Sources`` instance or a folder of Parquet tables."""
        return tables if isinstance(tables, Sources) else cls.from_folder(spark, tables)

    @classmethod
    def from_frames(cls, source_dfs: Mapping[str, DataFrame]) -> Sources:
        """Create sources from a mapping of source name to DataFrame."""

        def raise_missing_sources(name: str) -> DataFrame:
            missing = [
                source for source in SOURCES_BY_TABLE[name] if source not in source_dfs
            ]
            raise SourceError(
                f"no DataFrame was given for the source(s) {', '.join(missing)}"
            )

        return cls(raise_missing_sources, source_dfs)

    def replace(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the named sources overridden by the given DataFrames."""
        return Sources(self._table, self._frames | overrides, self.numbers)

    def protected_by(self, tokenizer: Tokenizer) -> Sources:
        """Return a copy that treats contract numbers in the warehouse and all feeds as tokenized.

        Jobs join on the tokens. A job that needs a number's format detokenizes it within a task,
        so plaintext numbers are never shuffled or written.
        """
        return Sources(self._table, self._frames, tokenizer)

    def normalized(self, rows: DataFrame, column: str) -> DataFrame:
        """Normalize the contract numbers in ``column`` to the feed format, preserving any tokenization."""
        return self.numbers.rekey(rows, column, normalize_number)

    def with_dashed(self, rows: DataFrame, column: str) -> DataFrame:
        """Add a ``dashed`` flag indicating whether the contract number in ``column`` contains a dash."""
        detokenized_df = self.numbers.unprotect(
            rows.withColumn("dashed", col(column)), "dashed"
        )
        return detokenized_df.withColumn("dashed", col("dashed").contains("-"))

    def arrived_by(self, day: date) -> Sources:
        """Return a copy with the dated feeds filtered to rows loaded on or before ``day``."""
        return self.replace(
            **{
                name: self[name].filter(f"load_dt <= DATE'{day}'")
                for name in DATED_FEEDS
            }
        )

    def late_numbers(self, day: date) -> DataFrame:
        """Return the ``cpz`` of every feed row that ``arrived_by`` filters out."""
        feeds_df = self.stack(DATED_FEEDS, ["cpz", "load_dt"])
        return feeds_df.filter(f"load_dt > DATE'{day}' OR load_dt IS NULL").select(
            "cpz"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._bound:
            self._bound[name] = self._rows([name]).selectExpr(*SCHEMAS[name].columns)
        return self._bound[name]

    def table(self, name: str) -> DataFrame:
        """Return a stored table without filtering by source."""
        return self._table(name)

    def stack(self, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Union several sources, selecting ``src_name`` and ``columns`` and scanning each table once.

        A column is null in the rows of a source that does not declare it.
        """
        column_types = source_columns(names)

        def select_group(group: Sequence[str]) -> DataFrame:
            source_expr = (
                SOURCE_COLUMN if len(group) > 1 else f"'{group[0]}' AS {SOURCE_COLUMN}"
            )
            return self._rows(group).selectExpr(
                source_expr, *(build_column_expr(group, column) for column in columns)
            )

        def build_column_expr(group: Sequence[str], column: str) -> str:
            sources_with_column = [
                name for name in group if column in SCHEMAS[name].columns
            ]
            if not sources_with_column:
                return f"CAST(NULL AS {column_types[column]}) AS {column}"
            if sources_with_column == group:
                return column
            return f"IF({is_one_of(SOURCE_COLUMN, sources_with_column)}, {column}, NULL) AS {column}"

        return union_all(map(select_group, self._stored_together(names)))

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Deduplicate a code book selection for a join, with each row's count in ``copies``.

        The broadcast hint is applied only if the code book is within ``BROADCAST_ROW_LIMIT``. A larger
        one is grouped and joined like any other table.
        """
        return (
            broadcast(collapse(lookup_df.coalesce(1)))
            if self._code_book_is_small
            else collapse(lookup_df)
        )

    def validate(self, names: Iterable[str] = SCHEMAS) -> None:
        """Validate the named sources (default: all), raising one ``SourceError`` that lists every failure.

        Loading a table lists its files and reads a footer, so the tables are loaded in parallel.
        """

        def get_validation_error(group: Sequence[str]) -> str | None:
            try:
                self._stored(group[0])
            except SourceError as error:
                return str(error)
            return None

        with ThreadPoolExecutor(len(SOURCES_BY_TABLE)) as pool:
            errors = [
                error
                for error in pool.map(
                    get_validation_error, self._stored_together(names)
                )
                if error
            ]
        if errors:
            raise SourceError("\n".join(errors))

    @cached_property
    def _code_book_is_small(self) -> bool:
        return self.stack(CODE_BOOK_SOURCES, []).offset(BROADCAST_ROW_LIMIT).isEmpty()

    def _stored_together(self, names: Iterable[str]) -> list[list[str]]:
        groups = defaultdict(list)
        for name in names:
            groups[name if name in self._frames else SCHEMAS[name].table].append(name)
        return list(groups.values())

    def _stored(self, name: str) -> DataFrame:
        """Return the DataFrame or table that backs a source."""
        if name in self._frames:
            return conform_to_schema(
                self._frames[name], SCHEMAS[name].columns, f"source {name}"
            )
        return self._table(SCHEMAS[name].table)

    def _rows(self, group: Sequence[str]) -> DataFrame:
        """Return the rows of a group of sources backed by the same table or DataFrame."""
        table_df = self._stored(group[0])
        is_shared_table = (
            SCHEMAS[group[0]].shares_table and group[0] not in self._frames
        )
        return (
            table_df.filter(is_one_of(SOURCE_COLUMN, group))
            if is_shared_table
            else table_df
        )
