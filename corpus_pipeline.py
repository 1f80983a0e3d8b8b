"""Five-stage pipeline that converts raw documents to token ids. Each stage consumes the previous output.

A stage takes a session, the current documents and the table directory. All but the last return the
columns of ``documents``. Each result is materialized in the shared scratch directory, so losing an
executor recomputes at most part of one stage.

All stages process texts without truncation, pass through extra columns regardless of name, and return
empty output for empty input. Ties are broken deterministically, as documented by each operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from covermart.llm.frames import read_table
from covermart.llm.language import fit_language_model, filter_by_language_score
from covermart.llm.line_dedup import filter_repeated_lines
from covermart.llm.mixing import cycled_weights, plan_mix
from covermart.llm.pieces import encode
from covermart.llm.queries import SOURCE_WEIGHTS, piece_vocabulary
from covermart.llm.simhash import drop_near_duplicates
from covermart.sources.scratch import ScratchSpace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labeled languages.

    Null texts and texts without letters are dropped. A null label does not exclude a document, unless
    all labels are null.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first, and drop documents left with no lines.

    ``n_chars`` is recomputed. Null and blank texts, and all other columns, are unchanged.
    """
    return filter_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates.

    Identical rows form a group, as do all null and blank texts. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight at the same corpus size. Each document appears 0 to 3 times, shuffled.

    A null source is treated as its own source. Null and blank texts are never sampled.
    """
    return plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS)).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids`` (null for null text) and verify the round trip."""
    return encode(docs, piece_vocabulary()).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_documents),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``.

    Each stage's output is deleted once the next is written, so at most two copies of the corpus exist.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = ScratchSpace(spark)
        docs = scratch.store(stage(spark, docs, sf_dir), name)
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
