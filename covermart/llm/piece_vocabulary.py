"""A SentencePiece model stored as numpy tables for vectorized substring lookups."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from covermart.llm.arrays import code_points

NO_PIECE = -1
# Limits the size of the broadcast tables. The largest public vocabularies are about a quarter of this.
MAX_PIECES = 1 << 20
HASH_BASE = 0x9E3779B97F4A7C15

_SPACE_MARK = "▁"
_SLOT_BITS = 20
_Piece = ModelProto.SentencePiece


@dataclass(frozen=True)
class MergeHistories:
    """BPE merge state, indexed by piece and step: the first and last sub-piece and the next merge's score."""

    first: np.ndarray
    last: np.ndarray
    next_score: np.ndarray


@dataclass
class Vocabulary:
    """Lookup tables for a model's pieces. Arrays indexed by piece id end with an entry for ``NO_PIECE``.

    ``keys`` are the sorted hashes of all pieces and their prefixes, and ``key_pieces`` the matching ids.
    ``inner_pairs`` is a hash-indexed mask of the character bigrams that occur within a piece.
    """

    keys: np.ndarray
    key_pieces: np.ndarray
    scores: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    inner_pairs: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array = field(repr=False)
    leading_space: bool
    merges: MergeHistories | None

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each hashed substring is a prefix of any piece, and its piece id or ``NO_PIECE``."""
        slots = np.searchsorted(self.keys, hashes)
        found = self.keys.take(slots, mode="clip") == hashes
        return found, np.where(
            found, self.key_pieces.take(slots, mode="clip"), NO_PIECE
        )

    def separable(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent pairs in ``codes`` that is true only if no piece can span the pair."""
        return ~self.inner_pairs[_pair_slots(codes)]

    def step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the score of each transition from ``prev_pieces`` to ``pieces``.

        For a unigram model this is the piece's log-probability. BPE scores only define merge priority.
        The BPE encoding is the unique path on which merging would leave every adjacent pair of pieces
        intact, so those transitions score 0 and all others score negative infinity.
        """
        if self.merges is None:
            return self.scores[pieces]
        pair_keys = (prev_pieces.astype(np.int64) + 1) * len(self.scores) + pieces
        slots = (
            pair_keys.view(np.uint64) * np.uint64(HASH_BASE)
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._known_pairs[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            left, right = np.divmod(new_keys, len(self.scores))
            entries[cache_misses] = (new_keys << 1 | self._stay_apart(left - 1, right))[
                inverse
            ]
            self._known_pairs[slots[cache_misses]] = entries[cache_misses]
        return np.where(entries & 1, np.float32(0), np.float32(-np.inf))

    @cached_property
    def _known_pairs(self) -> np.ndarray:
        """Fixed-size cache for ``_stay_apart``. Each slot packs a pair key and, in the low bit, the result."""
        return np.full(1 << _SLOT_BITS, -2, np.int64)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in priority order and return true where none crosses the boundary."""
        is_separate = np.ones(len(left), bool)
        active = np.flatnonzero(left != NO_PIECE)
        left_step, right_step = np.zeros((2, len(active)), np.intp)
        while len(active):
            left_state = (left[active], left_step)
            right_state = (right[active], right_step)
            tail = self.merges.last[left_state]
            head = self.merges.first[right_state]
            shift = np.uint64(HASH_BASE) ** self.sizes[head].astype(np.uint64)
            _, merged_ids = self.probe(self.hashes[tail] * shift + self.hashes[head])
            cross_score = np.where(
                merged_ids == NO_PIECE, -np.inf, self.scores[merged_ids]
            )
            left_score = self.merges.next_score[left_state]
            right_score = self.merges.next_score[right_state]
            # Ties go to the leftmost merge.
            crosses = (cross_score > left_score) & (cross_score >= right_score)
            is_separate[active[crosses]] = False
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            unresolved = ~crosses & np.isfinite(np.maximum(left_score, right_score))
            active = active[unresolved]
            left_step = left_step[unresolved]
            right_step = right_step[unresolved]
        return is_separate


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a lossless unigram or BPE model, i.e. one with byte fallback and no normalisation."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    _check_supported(model)
    ids = {
        piece.piece.replace(_SPACE_MARK, " "): piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == _Piece.NORMAL
    }
    scores = [piece.score for piece in model.pieces] + [0.0]
    sizes = np.ones(len(scores), np.intp)
    hashes = np.zeros(len(scores), np.uint64)
    id_by_hash: dict[int, int] = {}
    for text, piece_id in ids.items():
        *prefix_hashes, piece_hash = accumulate(
            (ord(character) + 1 for character in text),
            lambda acc, code: (acc * HASH_BASE + code) % 2**64,
        )
        id_by_hash |= {
            prefix: NO_PIECE for prefix in prefix_hashes if prefix not in id_by_hash
        }
        id_by_hash[piece_hash], sizes[piece_id], hashes[piece_id] = (
            piece_id,
            len(text),
            piece_hash,
        )
    keys = sorted(id_by_hash)

    inner_pairs = np.zeros(1 << _SLOT_BITS, bool)
    bigrams = {left + right for text in ids for left, right in pairwise(text)}
    inner_pairs[_pair_slots(code_points("".join(bigrams)))[::2]] = True
    surfaces = [_piece_bytes(piece, model) for piece in model.pieces]
    id_by_byte = {
        surfaces[i]: i
        for i, piece in enumerate(model.pieces)
        if piece.type == _Piece.BYTE
    }
    return Vocabulary(
        keys=np.array(keys, np.uint64),
        key_pieces=np.array([id_by_hash[key] for key in keys], np.int32),
        scores=np.array(scores, np.float32),
        sizes=sizes,
        hashes=hashes,
        inner_pairs=inner_pairs,
        byte_ids=np.array(
            [id_by_byte[bytes([value])] for value in range(256)], np.int32
        ),
        surfaces=pa.array(surfaces, pa.binary()),
        leading_space=model.normalizer_spec.add_dummy_prefix,
        merges=(
            _merge_histories(ids, scores)
            if model.trainer_spec.model_type == TrainerSpec.BPE
            else None
        ),
    )


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    checks = {
        "is neither unigram nor BPE": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "puts spaces after words": trainer.treat_whitespace_as_suffix,
        "has user-defined pieces": any(
            piece.type == _Piece.USER_DEFINED for piece in model.pieces
        ),
        f"has more than {MAX_PIECES} pieces": len(model.pieces) > MAX_PIECES,
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the model {' and '.join(errors)}")


def _pair_slots(codes: np.ndarray) -> np.ndarray:
    multiplier = np.uint32(HASH_BASE >> 32)
    return (codes[:-1] * multiplier + codes[1:]) * multiplier >> np.uint32(
        32 - _SLOT_BITS
    )


def _piece_bytes(piece: _Piece, model: ModelProto) -> bytes:
    """Return the bytes that a piece decodes to. Byte pieces have the form ``<0x0A>``."""
    match piece.type:
        case _Piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        case _Piece.CONTROL:
            return b""
        case _Piece.UNKNOWN:
            return model.trainer_spec.unk_surface.encode()
    return piece.piece.replace(_SPACE_MARK, " ").encode()


def _merge_histories(ids: dict[str, int], scores: list[float]) -> MergeHistories:
    """Run BPE on the characters of each piece and record every merge step."""
    shape = (len(scores), max(map(len, ids)))
    first, last = np.full((2, *shape), NO_PIECE, np.int32)
    next_score = np.full(shape, -np.inf, np.float32)
    for text, piece_id in ids.items():
        parts = list(text)
        for step in range(len(text)):
            first[piece_id, step], last[piece_id, step] = ids[parts[0]], ids[parts[-1]]
            if len(parts) == 1:
                break
            candidates = (left + right for left, right in pairwise(parts))
            merge_scores = [
                scores[ids[piece]] if piece in ids else -np.inf for piece in candidates
            ]
            if max(merge_scores) == -np.inf:
                raise ValueError(f"no merges lead to the piece {text!r}")
            next_score[piece_id, step] = max(merge_scores)
            merge_idx = merge_scores.index(max(merge_scores))
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
    return MergeHistories(first, last, next_score)
