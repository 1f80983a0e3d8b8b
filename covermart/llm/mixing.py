"""Mixes sources to target weights using weighted fair queueing.

Each source is a shuffled queue of documents that may be repeated for several epochs. A document's
virtual finish time is the cumulative word count of its source, including the document, divided by the
source's target. Sorting by finish time interleaves the sources proportionally throughout the mix, which
is truncated at the word budget. Only ids and sizes are shuffled until the texts are fetched, and
neither a source nor the list of sources has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from covermart.llm.frames import document_key, lookup_rows, clean_text
from covermart.llm.ordering import range_partition, add_row_index, running_total
from covermart.operators.copies import collapse, number_copies
from covermart.operators.joins import spread_join
from covermart.operators.reshape import unused_name
from covermart.sources.scratch import ScratchSpace, store

_WORD = r"[^\x20\x09-\x0D]+"
# Each source's queue is split into this many buckets per shuffle partition. It does not affect the result.
_PIECES_PER_PARTITION = 4


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``schedule`` has one row per occurrence of a document in the mix."""

    docs: DataFrame
    key: Column
    queue: DataFrame
    schedule: DataFrame

    def shares(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns: ``id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.
        """
        join_keys = ["key", "reached"]
        copy_counts = self.schedule.groupBy(*join_keys).count()
        return self.queue.join(copy_counts, join_keys, "left").selectExpr(
            "key.id AS id",
            "origin.source AS source",
            "size",
            "source_size",
            "target",
            "coalesce(count, 0) AS copies",
            "coalesce(count, 0) * size AS taken",
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, each repeated as often as it is scheduled."""
        position_column = unused_name("position", self.docs)
        scheduled_keys = self.schedule.select(
            "key", col("position").alias(position_column)
        )
        return (
            lookup_rows(self.docs, self.key, scheduled_keys)
            .orderBy(position_column)
            .drop(position_column)
        )


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order, nulls last."""
    sources = docs.select(col(source_column).alias("source")).distinct()
    indexed = add_row_index(
        sources, [col("source").asc_nulls_last()], ScratchSpace(docs.sparkSession)
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("index") % len(cycle)).cast("int")
    ]
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Plan a mix of whole documents with at most ``budget_share`` of the total word count of ``docs``.

    ``weights`` has columns ``source`` and ``weight``; sources missing from it are not sampled. The budget
    is allocated by weight. Each target is capped at ``max_repeats`` times its source's size, and the excess
    is redistributed to the other sources by weight. The mix is deterministic for a given input and ``seed``.

    Null sources and ids are treated as regular values. Null and blank texts have size 0 and are never
    selected. Long texts are never truncated. Duplicate rows are queued independently. Ties in finish time
    are broken by source order. Other columns pass through ``Mix.documents`` regardless of their names.
    Empty input produces an empty mix.
    """
    key = document_key(id_column, source_column, text_column)
    with ScratchSpace(docs.sparkSession) as scratch:
        # Wrap the source in a struct to make it a null-safe join key.
        doc_sizes = docs.select(
            key.alias("key"),
            struct(col(source_column).alias("source")).alias("origin"),
            regexp_count(clean_text(text_column), lit(_WORD))
            .cast("bigint")
            .alias("size"),
        )
        doc_sizes = scratch.store(number_copies(collapse(doc_sizes), "copy"), "sizes")
        sources = scratch.store(
            _join_source_weights(doc_sizes, weights, max_repeats), "sources"
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        target = least(
            "ceiling", col("weight") * _solve_words_per_weight(sources, budget)
        )
        targets = sources.select(
            "origin",
            "source_size",
            when(col("weight") > 0, target).otherwise(0.0).alias("target"),
        )
        queue = store(
            spread_join(_shuffle_within_sources(doc_sizes, seed), targets, "origin"),
            "queue",
        )
        schedule = store(
            _build_schedule(queue, max_repeats, scratch).filter(
                col("position") <= budget
            ),
            "schedule",
        )
    return Mix(docs, key, queue, schedule)


def _join_source_weights(
    doc_sizes: DataFrame, weights: DataFrame, max_repeats: int
) -> DataFrame:
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    return source_sizes.join(source_weights, "origin", "left").selectExpr(
        "origin",
        "source_size",
        f"double(source_size * {max_repeats}) AS ceiling",
        "greatest(double(weight), 0) AS weight",
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Use water-filling to find the words per unit weight at which the capped targets sum to the budget."""
    weighted_sources = sources.filter("weight > 0")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = col("ceiling") < col("weight") * words_per_weight
        capped_count, capped_words, uncapped_weight = weighted_sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("ceiling"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if capped_count <= prev_capped_count:
            return words_per_weight
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _shuffle_within_sources(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Order each source's documents by a seeded hash and add the cumulative word count as ``reached``.

    The hash includes ``copy``, so duplicate rows are spread across the queue and across tasks.
    """
    num_buckets = _PIECES_PER_PARTITION * int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashed = doc_sizes.withColumn("draw", xxhash64("key", "copy", lit(seed))).drop(
        "copy"
    )
    hashed = hashed.withColumn(
        "part", shiftright("draw", 64 - num_buckets.bit_length())
    )
    return running_total(
        hashed, "reached", col("size"), ["draw", "key"], by=["origin"]
    ).drop("draw", "part")


def _build_schedule(
    queue: DataFrame, max_repeats: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per document and epoch, with the mix's cumulative word count as ``position``."""
    occurrences = (
        queue.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_repeats - 1))))
        .selectExpr(
            "key",
            "origin",
            "size",
            "reached",
            "(epoch * source_size + reached) / target AS finish",
        )
    )
    order_by = ["finish", "origin", "reached"]
    schedule = running_total(
        range_partition(occurrences, order_by, scratch),
        "position",
        col("size"),
        ["place"],
    )
    return schedule.select("key", "reached", "finish", "position")
