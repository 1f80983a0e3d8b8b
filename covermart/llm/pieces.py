"""SentencePiece encoding and decoding, using a Viterbi search vectorized with numpy.

Each task splits its texts into words at boundaries that no piece can span, such as before a space, and
encodes each distinct word once. Words of equal length are batched and processed one character at a time:
the hashes of their active prefixes are looked up in the sorted piece keys, and the best-scoring piece
ending at each position becomes the backpointer. Encoding and decoding each take one pass, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from covermart.llm.arrays import code_points, list_array, offsets, batch_slices
from covermart.llm.frames import with_fields
from covermart.llm.piece_vocabulary import HASH_BASE, NO_PIECE, Vocabulary
from covermart.llm.shipping import ship_package

# Approximate number of bytes of text that a task processes per batch.
_MAX_BATCH_BYTES = 3_000_000
# The first code points that take 1, 2, 3 and 4 bytes in UTF-8.
_UTF8_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize each document's full text, adding ``ids``, ``n_tokens`` and ``round_trip`` columns.

    The ids match the SentencePiece library, without BOS and EOS tokens. The one exception is a literal
    U+2581, which the library would read as a space; it is encoded as bytes so that it is preserved.
    ``round_trip`` indicates whether decoding the ids reproduces the text exactly.

    Null text gives null ids and empty text an empty array; both count as 0 tokens. Ties between paths go
    to the longer last piece. Duplicate rows get identical ids. Other columns pass through unless their
    names collide with an output column. Empty input produces an empty result.
    """
    ship_package(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        strings = texts.fill_null("").to_pylist()
        ids = encode_texts(strings, broadcast_vocab.value)
        round_trip = [
            text == decoded
            for text, decoded in zip(strings, decode_ids(ids, broadcast_vocab.value))
        ]
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null()),
                ids.value_lengths().cast(pa.int64()),
                pa.array(round_trip, pa.bool_()),
            ],
            ["ids", "n_tokens", "round_trip"],
        )

    @arrow_udf("ids array<int>, n_tokens bigint, round_trip boolean")
    def encode_udf(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                encode_batch(texts[batch])
                for batch in batch_slices(sizes, _MAX_BATCH_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it twice.
    return with_fields(
        docs, encode_udf.asNondeterministic()(make_valid_utf8(text_column))
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids") -> DataFrame:
    """Decode each row's token ids into a ``text`` column, replacing any existing one.

    Null ids give null text and an empty array gives empty text. Control pieces and null elements are
    skipped. Invalid UTF-8 bytes and out-of-vocabulary ids decode to U+FFFD.
    """
    ship_package(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        decoded = [
            pa.array(decode_ids(ids[batch], broadcast_vocab.value), pa.string())
            for batch in batch_slices(sizes, _MAX_BATCH_BYTES)
        ]
        return pc.if_else(ids.is_valid(), pa.concat_arrays(decoded), None)

    return df.withColumn("text", decode_udf(col(ids_column).cast("array<int>")))


def encode_texts(texts: Sequence[str], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a batch of texts into lists of token ids."""
    prefix = " " * vocabulary.leading_space
    codes = code_points("".join(prefix + text for text in texts if text))
    text_bounds = offsets([len(prefix) + len(text) if text else 0 for text in texts])
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = vocabulary.separable(codes)
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(word_bounds * codes.itemsize), pa.py_buffer(codes)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_bounds) - 1, buffers
    ).dictionary_encode()
    unique_idx = np.empty(len(words.dictionary), np.intp)
    unique_idx[words.indices.to_numpy()] = np.arange(len(words))
    starts = word_bounds[unique_idx]
    ends = word_bounds[unique_idx + 1]

    ids_by_word = _encode_words(codes, starts, ends - starts, vocabulary).take(
        words.indices
    )
    return list_array(
        ids_by_word.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)],
        ids_by_word.values,
    )


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> list[str]:
    """Decode a batch of token id lists into texts."""
    flat_ids = ids.flatten()
    vocab_size = len(vocabulary.surfaces)
    surfaces = pa.concat_arrays([vocabulary.surfaces, pa.array(["�".encode()])])
    in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, vocab_size))
    parts = surfaces.take(pc.if_else(in_range, flat_ids, vocab_size)).fill_null(b"")
    joined = pc.binary_join(
        list_array(offsets(ids.value_lengths().fill_null(0)), parts), b""
    )
    prefix = " " * vocabulary.leading_space
    return [
        text.decode(errors="replace").removeprefix(prefix)
        for text in joined.to_pylist()
    ]


def _encode_words(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Return the token ids of each word as a list array."""
    order = np.argsort(sizes, kind="stable")
    ids = [np.empty(0, np.int32)]
    counts = np.zeros(len(sizes), np.intp)
    for size, first, count in zip(
        *np.unique(sizes[order], return_index=True, return_counts=True)
    ):
        group = slice(first, first + count)
        characters = codes[starts[order[group]] + np.arange(size)[:, None]]
        word_idx, end, piece_ids = _viterbi_paths(characters, vocabulary)
        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        is_unknown = piece_ids == NO_PIECE
        unknown_codes = characters[end[is_unknown] - 1, word_idx[is_unknown]]
        widths = np.ones(len(piece_ids), np.intp)
        widths[is_unknown] = np.searchsorted(_UTF8_BOUNDARIES, unknown_codes, "right")
        piece_ids = np.repeat(piece_ids, widths)
        utf8 = np.frombuffer(
            unknown_codes.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        piece_ids[piece_ids == NO_PIECE] = vocabulary.byte_ids[utf8]
        ids.append(piece_ids)
        counts[group] = np.bincount(word_idx, widths)
    return list_array(offsets(counts), np.concatenate(ids)).take(np.argsort(order))


def _viterbi_paths(
    characters: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Viterbi on equal-length words, given as a (position, word) array of code points.

    Returns the word index, end position and id of each piece on the best paths, in order.
    """
    length, num_words = characters.shape
    all_words = np.arange(num_words)
    best_scores = np.zeros((length + 1, num_words))
    backpointer = np.full((length + 1, num_words), NO_PIECE, np.int32)
    # Active prefixes: substrings that end at the current position and are a prefix of some piece.
    word_idx = np.empty(0, np.intp)
    hashes = np.empty(0, np.uint64)
    for end in range(1, length + 1):
        word_idx = np.concatenate((word_idx, all_words))
        hashes = np.concatenate(
            (hashes * np.uint64(HASH_BASE), np.zeros(num_words, np.uint64))
        )
        hashes += characters[end - 1][word_idx] + np.uint32(1)
        is_prefix, piece_ids = vocabulary.probe(hashes)
        # An out-of-vocabulary character falls back to bytes, so every word has a path.
        max_scores = np.where(
            piece_ids[-num_words:] == NO_PIECE, best_scores[end - 1], -np.inf
        )

        matches = np.flatnonzero(piece_ids != NO_PIECE)
        match_words = word_idx[matches]
        piece_ids = piece_ids[matches]
        prev_idx = (end - vocabulary.sizes[piece_ids]) * num_words + match_words
        scores = best_scores.take(prev_idx) + vocabulary.step_scores(
            backpointer.take(prev_idx), piece_ids
        )
        np.maximum.at(max_scores, match_words, scores)
        # Each word's substrings are ordered longest first, so the lowest index breaks ties by length.
        best_matches = np.flatnonzero(scores == max_scores[match_words])
        best_idx = np.full(num_words, len(piece_ids))
        np.minimum.at(best_idx, match_words[best_matches], best_matches)
        best_scores[end], backpointer[end] = (
            max_scores,
            np.append(piece_ids, NO_PIECE)[best_idx],
        )
        word_idx = word_idx[is_prefix]
        hashes = hashes[is_prefix]

    on_path = np.zeros((num_words, length + 1), bool)
    word_idx = all_words
    end = np.full(num_words, length)
    while len(word_idx):
        on_path[word_idx, end] = True
        end = end - vocabulary.sizes[backpointer[end, word_idx]]
        word_idx, end = word_idx[end > 0], end[end > 0]
    word_idx, end = np.nonzero(on_path)
    return word_idx, end, backpointer[end, word_idx]
