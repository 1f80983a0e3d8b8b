"""Span-level language identification.

A word's script restricts its candidates to the languages written in that script. Character n-grams score
the word for each candidate, and Viterbi decoding finds the best label sequence for the whole text, with a
penalty for each language switch. Labelling takes a single pass over the rows, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from covermart.llm.arrays import list_array, offsets, batch_slices
from covermart.llm.frames import clean_text, with_fields
from covermart.llm.scripts import (
    GRAM_BUCKETS,
    NO_LETTER,
    NUM_SCRIPTS,
    Words,
    split_words,
)
from covermart.llm.shipping import ship_package
from covermart.operators.reshape import unused_name

UNDETERMINED = "und"
# Limits the model to 64 MB, since it is collected and broadcast. More languages raise an error.
MAX_LANGUAGES = 256
# Minimum share of a language's words that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02
# Cap on one word's evidence against a candidate, in nats, so a single outlier cannot start a new span.
MAX_WORD_EVIDENCE = 5.0
SWITCH_PENALTY = 10.0

# Maximum batch size within a task, measured as characters times languages.
_MAX_BATCH_CELLS = 4_000_000
_SMOOTHING = 0.01
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:bigint, end:bigint, lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """The n-gram bucket log-probabilities and the scripts used by each of ``languages``."""

    languages: list[str]
    gram_scores: np.ndarray
    writes: np.ndarray


def fit_language_model(
    train_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    rows_per_language: int = 5_000,
) -> LanguageModel:
    """Fit a model on a sample of up to roughly ``rows_per_language`` distinct, untruncated texts per label.

    Sampling is hash-based, so it is deterministic. Rows with no label or no letters are ignored. If no
    other rows remain, the model has no languages.
    """
    ship_package(train_df.sparkSession)
    rows = train_df.select(
        col(label_column).cast("string"), clean_text(text_column)
    ).toDF("lang", "text")
    rows = rows.filter(col("lang") != UNDETERMINED)
    row_counts = dict(rows.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")

    names = sorted(row_counts)
    counts = np.zeros((len(names), GRAM_BUCKETS + NUM_SCRIPTS))
    if names:
        language = (array_position(lit(names), col("lang")) - 1).cast("int")
        bucket = pmod(
            xxhash64("text"), lit([row_counts[name] for name in names])[language]
        )
        sample = (
            rows.filter(bucket < rows_per_language)
            .select(language.alias("language"), "text")
            .distinct()
        )
        partial_counts = sample.mapInArrow(
            _count_features, "language bigint, feature bigint, count bigint"
        )
        totals = partial_counts.groupBy("language", "feature").sum("count").toArrow()
        language, feature, count = (column.to_numpy() for column in totals.columns)
        counts[language, feature] = count

    ngrams, scripts = counts[:, :GRAM_BUCKETS], counts[:, GRAM_BUCKETS:]
    ngrams[:, 0] = scripts[:, NO_LETTER] = 0
    observed = np.flatnonzero(scripts.any(axis=1))
    ngrams, scripts = (
        freq[observed] / freq[observed].sum(axis=1, keepdims=True)
        for freq in (ngrams, scripts)
    )
    gram_scores = np.log(ngrams + _SMOOTHING / GRAM_BUCKETS).astype(np.float32)
    gram_scores[:, 0] = 0
    return LanguageModel(
        [names[i] for i in observed], gram_scores, scripts >= MIN_SCRIPT_SHARE
    )


def label_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to ``docs``, replacing any columns with the same names.

    ``spans`` holds the ``start``, exclusive ``end`` (in code points) and ``lang`` of each single-language
    span. ``lang_pred`` is the language with the most letters, weighted by each span's confidence, and
    ``score`` is its share of all letters. Ties go to the name that sorts first. Letters in a script that
    no language uses do not count towards any language.

    Predictions use the full text and nothing else, so duplicate rows get the same labels. A text that is
    null or has no letters is labelled ``und`` with score 0 and no spans, as is every text if the model
    has no languages. Empty input returns an empty result.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    max_batch_size = _MAX_BATCH_CELLS // max(len(model.languages), 4)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        # Batch texts of similar length, because the longest text sets a batch's number of Viterbi steps.
        sizes = pc.binary_length(texts).to_numpy()
        order = np.argsort(sizes)
        predictions = [
            _predict_languages(
                texts.take(order[chunk]).to_pylist(),
                broadcast_model.value,
                switch_penalty,
            )
            for chunk in batch_slices(sizes[order], max_batch_size)
        ]
        return pa.concat_arrays(predictions).take(np.argsort(order))

    # Mark as nondeterministic so that a downstream filter on the labels does not evaluate the UDF twice.
    return with_fields(docs, predict.asNondeterministic()(clean_text(text_column)))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` whose predicted language scores at least ``min_score``, unchanged.

    Drops texts that are null, have no letters, use unknown scripts or have no dominant language.
    """
    row_column = unused_name("row", docs)
    packed = docs.select(struct("*").alias(row_column), col(text_column).alias("text"))
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return label_languages(packed, model).filter(is_confident).select(f"{row_column}.*")


def viterbi_spans(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run batched Viterbi decoding on ``scores`` (language by word) for texts of ``word_counts`` words.

    Returns the first word index and the language of each span on the best paths, in word order.
    """
    word_indices = np.arange(scores.shape[1], dtype=np.int32)
    text_offsets = offsets(word_counts)
    step = word_indices - np.repeat(text_offsets[:-1], word_counts)
    # Use a time-major layout with the longest text first, so each step's active texts are contiguous.
    widths = np.bincount(step)
    step_offsets = offsets(widths)
    packed_indices = step_offsets[step] + np.repeat(
        np.argsort(np.argsort(-word_counts)), word_counts
    )
    lattice = np.empty_like(scores)
    lattice[:, packed_indices] = scores
    previous = np.zeros_like(lattice[:, : widths[0]])
    for start, width in zip(step_offsets.tolist(), widths.tolist()):
        current = lattice[:, start : start + width]
        current += np.maximum(previous[:, :width], -penalty)
        current -= current.max(axis=0)
        previous = current
    lattice = lattice.take(packed_indices, axis=1)

    switched = np.roll(lattice < -penalty, 1, axis=1) | (step == 0)
    span_start = np.maximum.accumulate(switched * word_indices, axis=1)
    start_labels = np.full(len(word_indices), -1)
    last = text_offsets[1:][word_counts > 0] - 1
    while len(last):
        label = lattice[:, last].argmax(axis=0)
        first = span_start[label, last]
        start_labels[first] = label
        last = first[step[first] > 0] - 1
    start_indices = np.flatnonzero(start_labels >= 0)
    return start_indices, start_labels[start_indices]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language: n-gram buckets first, then words per script."""
    totals = defaultdict(lambda: np.zeros(GRAM_BUCKETS + NUM_SCRIPTS, np.int64))
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = totals[language.as_py()]
            for chunk in batch_slices(
                pc.binary_length(texts).to_numpy(), _MAX_BATCH_CELLS // 4
            ):
                words = split_words(texts[chunk].to_pylist())
                for features in (
                    *words.grams,
                    words.scripts.astype(np.intp) + GRAM_BUCKETS,
                ):
                    counts += np.bincount(features, minlength=len(counts))
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": [language] * len(nonzero),
                "feature": nonzero,
                "count": counts[nonzero],
            }
        )


def _word_scores(
    words: Words, candidates: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Score each language relative to the best one per word. All languages tie on unknown scripts."""
    scores = np.zeros(candidates.shape, np.float32)
    for language in np.flatnonzero(candidates.any(axis=1)):
        char_scores = sum(
            model.gram_scores[language].take(buckets) for buckets in words.grams
        )
        scores[language] = np.add.reduceat(char_scores, words.starts) / len(words.grams)
    excluded = ~candidates & candidates.any(axis=0)
    scores = np.where(excluded, -np.inf, scores * candidates)
    return np.where(
        excluded, -np.inf, np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE)
    )


def _predict_languages(
    texts: Sequence[str], model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = split_words(texts)
    names = pa.array([*model.languages, UNDETERMINED])
    word_to_text = np.repeat(np.arange(len(texts)), words.counts)
    letter_counts = (words.ends - words.starts) * (words.scripts != NO_LETTER)
    total_letters = np.bincount(word_to_text, letter_counts, len(texts))
    votes = np.zeros((len(texts), len(names)))
    first = last = label = np.empty(0, np.intp)

    if model.languages and letter_counts.any():
        candidates = model.writes.take(words.scripts, axis=1)
        scores = _word_scores(words, candidates, model)
        first, label = viterbi_spans(scores, words.counts, penalty)
        last = np.append(first[1:], len(letter_counts)) - 1
        span_scores = np.add.reduceat(scores, first, axis=1, dtype=np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=0))
        confidence = odds[label, np.arange(len(label))] / odds.sum(axis=0)
        known_letters = np.add.reduceat(letter_counts * candidates.any(axis=0), first)
        np.add.at(votes, (word_to_text[first], label), known_letters * confidence)
        first, last, label = (
            values[known_letters > 0] for values in (first, last, label)
        )

    span_to_text = word_to_text[first]
    offset = words.origins[span_to_text]
    spans = pa.StructArray.from_arrays(
        [words.starts[first] - offset, words.ends[last] - offset, names.take(label)],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            names.take(
                np.where(total_letters > 0, votes.argmax(axis=1), len(model.languages))
            ),
            votes.max(axis=1) / np.maximum(total_letters, 1),
            list_array(offsets(np.bincount(span_to_text, minlength=len(texts))), spans),
        ],
        ["lang_pred", "score", "spans"],
    )
