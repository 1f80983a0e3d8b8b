"""Generate candidate pairs for cosine similarity using collision-counting LSH on 96-byte vector sketches.

Similar vectors stay close under almost every random projection. Each vector centers a window on its
position in each sorted projection and collides with the vectors inside it (Huang, Feng, Zhang, Fang and
Ng, 2015). A pair is a candidate if it reaches a collision count that true matches reach with high
probability.

A window covers a fixed fraction of all vectors, so counting over the full dataset would be quadratic.
Collisions are therefore counted within buckets (cells) of several hash tables, keyed by the sign bits of
additional projections.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

# A sketch has one byte per projection, followed by sign bits from which each hash table samples its key.
PROJECTIONS = 64
SIGN_BITS = 256
STEPS_PER_UNIT = 32
# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_DEVIATIONS = 1.8
# Target about CELL_ROWS vectors per bucket, with at least 2 ** MIN_CELL_BITS buckets.
CELL_ROWS = 512
MIN_CELL_BITS = 3


@dataclass(frozen=True)
class Calibration:
    """LSH parameters: ``window`` in quantization steps, minimum collision count, and sign bits per table."""

    window: int
    min_collisions: int
    table_bits: np.ndarray
    seed: int

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the sketch of each unit vector as a row of bytes."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (unit_vectors.shape[1], PROJECTIONS + SIGN_BITS)
        )
        projections, signs = np.hsplit(unit_vectors @ directions, [PROJECTIONS])
        quantized = np.clip(
            np.floor(projections * STEPS_PER_UNIT) + 128, 0, 255
        ).astype(np.uint8)
        return np.hstack((quantized, np.packbits(signs > 0, axis=1)))

    def cells(self, sketches: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        signs = np.unpackbits(sketches[:, PROJECTIONS:], axis=1)
        return sum(
            signs[:, bits].astype(np.int64) << shift
            for shift, bits in enumerate(self.table_bits.T)
        )

    def collisions(
        self, sketches: np.ndarray, queries: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """For each query-target pair, count the projections where the target is in the query's window."""
        projections = sketches[:, :PROJECTIONS].T.astype(np.int16)
        order = np.argsort(projections, axis=1, kind="stable")
        rank_dtype = np.min_scalar_type(len(sketches))
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        for projection, sorter, ranks in zip(
            projections, order, np.argsort(order, axis=1).astype(rank_dtype)
        ):
            low = np.searchsorted(
                projection[sorter], projection[queries] - self.window, "left"
            ).astype(rank_dtype)
            high = np.searchsorted(
                projection[sorter], projection[queries] + self.window, "right"
            ).astype(rank_dtype)
            # Unsigned subtraction wraps for ranks below the window, so one comparison checks both bounds.
            counts += (ranks[targets] - low[:, None] < (high - low)[:, None]).view(
                np.uint8
            )
        return counts

    def candidates(
        self,
        sketches: np.ndarray,
        clique_ids: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        table_index: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compare two blocks of a bucket. Return each block's rows with candidates, and the pair mask.

        To avoid duplicates, a pair is emitted only for the first hash table in which it shares a bucket.
        Pairs with equal ``clique_ids`` are already known to match and are excluded.
        """
        pair_mask = self.collisions(sketches, left, right) >= self.min_collisions
        pair_mask &= clique_ids[left, None] != clique_ids[right]
        left, right, pair_mask = _drop_unpaired_rows(
            left, right, np.triu(pair_mask, 1) if left is right else pair_mask
        )
        for left_buckets, right_buckets in zip(
            self.cells(sketches[left]).T[:table_index], self.cells(sketches[right]).T
        ):
            pair_mask &= left_buckets[:, None] != right_buckets
        return _drop_unpaired_rows(left, right, pair_mask)


def calibrate(
    threshold: float, recall: float, vectors: int, seed: int = 0
) -> Calibration:
    """Choose LSH parameters so a pair at ``threshold`` becomes a candidate with probability ``recall``.

    The false negative budget is split equally between bucketing and collision counting. More similar
    pairs have higher recall.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    miss_budget = (1 - recall) / 2
    collision_pmf = _binomial_pmf(
        PROJECTIONS, math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
    )

    num_bits = max((vectors // CELL_ROWS).bit_length(), MIN_CELL_BITS)
    agreement_pmf = _binomial_pmf(SIGN_BITS, 1 - math.acos(threshold) / math.pi)
    miss_probs = [
        1 - math.comb(matching_bits, num_bits) / math.comb(SIGN_BITS, num_bits)
        for matching_bits in range(SIGN_BITS + 1)
    ]
    num_tables = next(
        n for n in count(1) if agreement_pmf @ np.power(miss_probs, n) <= miss_budget
    )
    rng = np.random.default_rng([seed, num_bits])
    return Calibration(
        window=math.ceil(
            WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold) * STEPS_PER_UNIT
        ),
        min_collisions=int((np.cumsum(collision_pmf) <= miss_budget).sum()),
        table_bits=np.array(
            [rng.choice(SIGN_BITS, num_bits, replace=False) for _ in range(num_tables)]
        ),
        seed=seed,
    )


def _binomial_pmf(trials: int, probability: float) -> np.ndarray:
    successes = np.arange(trials + 1)
    coefficients = np.array([float(math.comb(trials, k)) for k in successes])
    return (
        coefficients
        * probability**successes
        * (1 - probability) ** (trials - successes)
    )


def _drop_unpaired_rows(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return left[row_mask], right[column_mask], pair_mask[row_mask][:, column_mask]
