"""Helpers for building small test corpora. All texts, vectors and addresses built here are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Intermediate and output column names, used to check that input columns with the same names are handled safely.
COLLIDING_COLUMN_NAMES = """key _key _lane _fields _row _lines _page _position _report
    blob row lines pos col part rank size
    id vector node host layout entry score spans secrets fingerprint n_removed ids partition""".split()

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni ma mi".split(),
    "bb": "sch berg ung ein ach ver keit pf".split(),
    "cc": "eau oir ment que eux ré çon elle".split(),
    "ru": "по ст ов ра не ко ли ны".split(),
}


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, adding a dummy column for each colliding name not in ``schema``."""
    df = spark.createDataFrame(spark.createDataFrame(rows, schema).toArrow(), schema)
    return df.withColumns(
        {name: lit("junk") for name in COLLIDING_COLUMN_NAMES if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def make_embeddings_df(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "vec_id bigint, embedding array<float>")


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in component_by_node.items()}
