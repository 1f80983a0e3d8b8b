"""Extracts the main text of web pages using a wrapper (template) inferred from all pages of each host.

Pages of one host with the same expression share a *layout*. Slot statistics are first aggregated per
layout, which reduces a large host to its distinct layouts before the shuffle. The layouts are merged into
the host's wrapper, first within salt buckets (the ``lane`` column) and then across them. Matching each
layout against the wrapper identifies its article slots, and that result is joined back to the pages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, fields
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from covermart.llm.article import SlotStats, article_slots, title_slots
from covermart.llm.frames import join_results, clean_text
from covermart.llm.markup import parse_page
from covermart.llm.shipping import ship_package
from covermart.llm.url_filter import host_of
from covermart.llm.wrappers import Term, bind, infer_wrapper, parse_expression
from covermart.operators.reshape import union_all, unused_name
from covermart.sources.scratch import ScratchSpace, store

# Maximum number of tasks used to merge the layouts of one host.
SALT_BUCKETS = 1_024

_BATCH_SIZE = 256
_SLOT_STATS_SCHEMA = (
    f"array<struct<{', '.join(f'{field.name}:bigint' for field in fields(SlotStats))}>>"
)
_WRAPPER_SCHEMA = (
    f"host string, lane bigint, expression string, evidence {_SLOT_STATS_SCHEMA}"
)


def infer_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return the wrapper ``expression`` and slot statistics (``evidence``) for each ``host`` with text."""
    return _build_wrappers(_aggregate_layouts(pages, url_column, html_column))


def extract_main_text(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract each page's article into a ``text`` column, replacing any existing column with that name.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed.
    The remaining blocks are joined with newlines in page order, regardless of length.

    Null or empty pages, and pages without an article, get an empty string. Pages without a parsable host
    share one wrapper. Ties between containers go to the first. Duplicate rows are preserved and do not
    cause their text to be treated as boilerplate. Other columns pass through, and empty input returns an
    empty result. The result does not depend on how the rows are partitioned.
    """
    page_column = unused_name("page", pages)
    with ScratchSpace(pages.sparkSession) as scratch:
        layouts = scratch.store(
            _aggregate_layouts(pages, url_column, html_column), "layouts"
        )
        # Replicate the host's wrapper to each salt bucket. Its layout is null, so it sorts first.
        wrappers = (
            layouts.select("host", "lane")
            .distinct()
            .join(_build_wrappers(layouts), "host")
        )
        schema = "host string, layout bigint, wanted array<boolean>"
        slot_masks = _apply_per_salt_bucket(
            union_all([layouts, wrappers]), _choose_slots, schema
        )
        slot_masks = store(
            slot_masks.selectExpr("struct(host, layout) AS key", "wanted AS text"),
            "choices",
        )

    page = col(page_column)
    parse_udf = _make_page_udf(
        _blocks, "layout bigint, blocks array<struct<slot:int, text:string>>"
    )
    key = struct(_host(url_column).alias("host"), page["layout"].alias("layout"))
    joined = join_results(
        pages.withColumn(page_column, parse_udf(clean_text(html_column))),
        key,
        slot_masks,
    )
    article_blocks = F.filter(page["blocks"], lambda block: col("text")[block["slot"]])
    return joined.withColumn("text", array_join(article_blocks["text"], "\n")).drop(
        page_column
    )


def _host(url_column: str) -> Column:
    return coalesce(host_of(col(url_column)), lit(""))


def _aggregate_layouts(
    pages: DataFrame, url_column: str, html_column: str
) -> DataFrame:
    """Return each host's distinct layouts, with their ``expression``, ``evidence`` and ``lane``."""
    ship_package(pages.sparkSession)
    slots_schema = "array<struct<chars:bigint, linked:bigint, digest:bigint>>"
    summary_udf = _make_page_udf(
        _summarize_page,
        f"layout bigint, expression string, page bigint, slots {slots_schema}",
    )
    summaries = pages.select(
        _host(url_column).alias("host"),
        summary_udf(clean_text(html_column)).alias("summary"),
    )
    slot_stats = struct(
        count("*").alias("pages"),
        F.sum("col.chars").alias("chars"),
        F.sum("col.linked").alias("linked"),
        F.min("col.digest").alias("least_text"),
        F.max("col.digest").alias("greatest_text"),
        F.min("page").alias("least_page"),
        F.max("page").alias("greatest_page"),
    )
    return (
        summaries.select("host", "summary.*")
        .select("host", "layout", "expression", "page", posexplode("slots"))
        .withColumn("expression", when(col("pos") == 0, col("expression")))
        .groupBy("host", "layout", "pos")
        .agg(F.max("expression").alias("expression"), slot_stats.alias("seen"))
        .groupBy("host", "layout")
        .agg(
            F.max("expression").alias("expression"),
            sort_array(collect_list(struct("pos", "seen")))["seen"].alias("evidence"),
        )
        .withColumn("lane", col("layout") % SALT_BUCKETS)
    )


def _build_wrappers(layouts: DataFrame) -> DataFrame:
    partial_wrappers = _apply_per_salt_bucket(layouts, _merge_layouts, _WRAPPER_SCHEMA)
    unsalted = partial_wrappers.withColumns({"layout": col("lane"), "lane": lit(0)})
    return _apply_per_salt_bucket(unsalted, _merge_layouts, _WRAPPER_SCHEMA).drop(
        "lane"
    )


def _apply_per_salt_bucket(
    rows: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each (host, salt bucket) group through ``func`` in layout order, without materializing it."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_BATCH_SIZE)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            itemgetter("host", "lane"),
        )
        results = (result for key, group in groups for result in func(*key, group))
        for result_batch in batched(results, _BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(result_batch, row_type))

    sorted_rows = rows.repartition("host", "lane").sortWithinPartitions(
        "host", "lane", "layout"
    )
    return sorted_rows.mapInArrow(process_partition, schema)


def _make_page_udf(
    func: Callable[[str], dict], schema: str
) -> Callable[[Column], Column]:
    row_type = to_arrow_type(DataType.fromDDL(schema))

    @arrow_udf(schema)
    def read_pages(pages: pa.Array) -> pa.Array:
        results = (func(page.as_py()) for page in pages)
        return pa.concat_arrays(
            [pa.array(batch, row_type) for batch in batched(results, _BATCH_SIZE)]
        )

    # Mark as nondeterministic so that filters Spark infers from joins do not evaluate the UDF twice.
    return read_pages.asNondeterministic()


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _summarize_page(html: str) -> dict:
    """Return a page's layout, its slot statistics and a fingerprint of its title and longest block."""
    page, blocks = parse_page(html)
    slots = []
    for slot in page.slots():
        text = "".join(blocks[i].text for i in slot.seen)
        slots.append(
            (len(text), sum(blocks[i].linked for i in slot.seen), _digest(text))
        )
    signature = "".join(blocks[i].text for slot in title_slots(page) for i in slot.seen)
    signature += max((block.text for block in blocks), key=len, default="")
    expression = str(page)
    return {
        "layout": _digest(expression),
        "expression": expression,
        "page": _digest(signature),
        "slots": slots,
    }


def _blocks(html: str) -> dict:
    page, blocks = parse_page(html)
    slot_by_block = {
        i: slot_index for slot_index, slot in enumerate(page.slots()) for i in slot.seen
    }
    slot_texts = [(slot_by_block[i], block.text) for i, block in enumerate(blocks)]
    return {"layout": _digest(str(page)), "blocks": slot_texts}


def _row_to_term(row: dict) -> Term:
    return parse_expression(
        row["expression"], (SlotStats(**stats) for stats in row["evidence"])
    )


def _merge_layouts(host: str, lane: int, rows: Iterator[dict]) -> Iterator[dict]:
    wrapper = infer_wrapper(map(_row_to_term, rows))
    slot_stats = [asdict(slot.seen) for slot in wrapper.slots()]
    yield {
        "host": host,
        "lane": lane,
        "expression": str(wrapper),
        "evidence": slot_stats,
    }


def _choose_slots(host: str, _: int, rows: Iterator[dict]) -> Iterator[dict]:
    wrapper = _row_to_term(next(rows))
    for row in rows:
        page = _row_to_term(row)
        bind(wrapper, page)
        yield {"host": host, "layout": row["layout"], "wanted": article_slots(page)}
