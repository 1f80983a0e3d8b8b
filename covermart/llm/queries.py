"""Corpus operators with production settings. Each query takes a Spark session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from covermart.llm.embedding_dedup import embedding_groups
from covermart.llm.frames import read_table
from covermart.llm.html_extraction import extract_main_text
from covermart.llm.language import fit_language_model, label_languages
from covermart.llm.line_dedup import remove_repeated_lines
from covermart.llm.mixing import cycled_weights, plan_mix
from covermart.llm.neighbours import nearest_neighbours
from covermart.llm.piece_vocabulary import Vocabulary, load_vocabulary
from covermart.llm.pieces import encode
from covermart.llm.simhash import near_duplicate_groups
from covermart.sources.scratch import ScratchSpace

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Embeddings whose id is a multiple of this are used as queries.
QUERY_SPACING = 20
PIECE_MODEL = "piece_bpe_32k.model"


def piece_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the SentencePiece model at ``model_file``, defaulting to the one in ``TOKENIZER_DIR``."""
    return load_vocabulary(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, with a third ``held_out`` as a test set."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return label_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix and return each document's sampled word count and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    shares = plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS)).shares()
    return shares.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appear in an earlier document, and report the removed runs."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed", "removed_runs")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its group, and whether it is canonical."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 by inner product, using every twentieth vector as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SPACING == 0), k=20
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the text round-trips."""
    encoded = encode(
        read_table(spark, data_dir, "documents"), piece_vocabulary(model_file)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")
