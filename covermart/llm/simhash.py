"""Near-duplicate text detection using SimHash fingerprints and multi-index hashing.

Each fingerprint is split into segments, with one hash table per segment (Norouzi, Punjani and Fleet,
2012). Two fingerprints within the distance threshold differ by at most one bit in some segment, so
probing a small Hamming ball around each segment finds every matching pair. Fingerprints are
deduplicated first, so exact duplicates add no extra table entries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
)

from covermart.llm.frames import document_key, lookup_rows, clean_text
from covermart.llm.shipping import ship_package
from covermart.operators.graph import connected_components
from covermart.operators.joins import spread_join
from covermart.sources.scratch import ScratchSpace, store

BITS = 64
HASH_SEED = 42
_HASH_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class _Segment:
    """The bit range indexed by one hash table, and whether its probes allow a one-bit mismatch."""

    bits: range
    tolerant: bool

    @property
    def mask(self) -> Column:
        return _signed_long_literal(sum(1 << bit for bit in self.bits))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a non-null text as a signed long.

    The text is split on ASCII whitespace, and only A-Z are lowercased. Every shingle of ``shingle_words``
    words, including repeats, is hashed with XXH64, and each bit is set by strict majority vote.
    A shorter text is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    ship_package(SparkSession.active())

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. The search is exact and texts are not truncated. Null and
    blank texts have fingerprint 0 and are matched as usual. Rows with null ids are included, but
    ``component_id`` is null only if every id in the component is null. Duplicate rows are preserved,
    other columns are ignored, and empty input returns an empty result.
    """
    fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return spread_join(fingerprints, representatives, "fingerprint").select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each group in ``near_duplicate_groups``.

    Identical rows are deduplicated, and ties on id are broken by a digest of the text.
    """
    _, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_column, text_column
    )
    keys_to_keep = representatives.filter("keeper = first").select(
        col("keeper").alias("key")
    )
    return lookup_rows(docs, document_key(id_column, text_column), keys_to_keep)


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, scratch: ScratchSpace
) -> DataFrame:
    """Return pairs (``a``, ``b``) of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each probe is joined to its bucket's entries and filtered on the full distance. If a bucket has more
    entries than there are possible neighbours, the probe enumerates and looks up those neighbours instead.
    Both strategies are exact, and together they bound the work per probe regardless of bucket skew.
    The result may contain duplicate pairs.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must lie between 0 and {BITS // 2 - 1}")
    segments = _segments(max_distance)
    fingerprint_col = col("fingerprint")
    join_keys = ["value", "mask"]

    def explode_buckets(tolerant: bool) -> Column:
        flips = [(seg, 0) for seg in segments]
        flips += [
            (seg, 1 << bit)
            for seg in segments
            if tolerant and seg.tolerant
            for bit in seg.bits
        ]
        structs = (
            struct(seg.mask.alias("mask"), _signed_long_literal(flip).alias("flip"))
            for seg, flip in flips
        )
        return inline(array(*structs))

    value_expr = "(fingerprint ^ flip) & mask AS value"
    entries = fingerprints.select(
        fingerprint_col, explode_buckets(tolerant=False)
    ).selectExpr("fingerprint AS b", "mask", value_expr)
    # When two segments differ by one bit, only the side with that bit set needs to probe.
    probes = fingerprints.select(
        fingerprint_col, explode_buckets(tolerant=True)
    ).filter("fingerprint & flip = flip")
    probes = probes.selectExpr("fingerprint AS a", "flip", "mask", value_expr)
    hits = spread_join(probes, entries.groupBy(*join_keys).count(), join_keys).filter(
        "flip != 0 OR count > 1"
    )
    hits = scratch.store(hits, "hits")

    free_bits = BITS - min(len(seg.bits) for seg in segments)
    is_skewed = col("count") > sum(
        math.comb(free_bits, num_flips) for num_flips in range(max_distance + 1)
    )
    bucket_pairs = spread_join(hits.filter(~is_skewed), entries, join_keys).filter(
        f"bit_count(a ^ b) <= {max_distance}"
    )
    candidates = _enumerate_neighbours(hits.filter(is_skewed), max_distance)
    enumerated_pairs = spread_join(
        candidates, fingerprints.select(fingerprint_col.alias("b")), "b", "left_semi"
    )
    return bucket_pairs.select("a", "b").unionByName(enumerated_pairs).filter("a != b")


def _segments(max_distance: int) -> list[_Segment]:
    """Split the bits into segments so that any pair within ``max_distance`` matches on at least one.

    By the pigeonhole principle, differing by two bits in every tolerant segment and one bit in every
    other segment would exceed ``max_distance``.
    """
    count = max_distance // 2 + 1
    bounds = [BITS * i // count for i in range(count + 1)]
    return [
        _Segment(range(bounds[i], bounds[i + 1]), i <= max_distance - count)
        for i in range(count)
    ]


def _enumerate_neighbours(hits: DataFrame, max_distance: int) -> DataFrame:
    """Generate every possible ``b`` in a probe's bucket that is within ``max_distance`` of ``a``.

    Bits outside the mask are flipped in ascending order of position.
    """
    candidates = hits.selectExpr("a", "a ^ flip AS b", "mask", "-1 AS bit")
    can_flip = f"bit < {BITS} AND bit_count(a ^ b) < {max_distance}"
    for _ in range(max_distance):
        # Position BITS is a sentinel meaning no further flips.
        candidates = (
            candidates.withColumn(
                "bit",
                expr(f"explode(sequence(IF({can_flip}, bit + 1, {BITS}), {BITS}))"),
            )
            .withColumn("flip", expr(f"IF(bit < {BITS}, shiftleft(1L, bit), 0L)"))
            .filter("flip & mask = 0")
            .withColumn("b", expr("b ^ flip"))
        )
    return candidates.select("a", "b")


def _group_by_fingerprint(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and choose a representative for each near-duplicate group.

    The first DataFrame has each row's ``key`` and ``fingerprint``. The second maps each fingerprint to
    its smallest key (``first``) and the key of its group's representative (``keeper``).
    """
    fingerprints = docs.select(
        document_key(id_column, text_column).alias("key"),
        fingerprint(clean_text(text_column), shingle_words).alias("fingerprint"),
    )
    fingerprints = store(fingerprints, "fingerprints")
    with ScratchSpace(docs.sparkSession) as scratch:
        deduped = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")),
            "distinct",
        )
        components = connected_components(
            find_hamming_pairs(deduped, max_distance, scratch), scratch
        )
        members = components.withColumnRenamed("node", "fingerprint").join(
            deduped, "fingerprint"
        )
        members = scratch.store(members, "linked")
        min_keys = members.groupBy("component").agg(F.min("first").alias("keeper"))
        assignments = spread_join(members, min_keys, "component").select(
            "fingerprint", "keeper"
        )
        representatives = deduped.join(assignments, "fingerprint", "left")
        return fingerprints, store(
            representatives.withColumn("keeper", coalesce("keeper", "first")), "keepers"
        )


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> (BITS - 1) << BITS)).cast("bigint")


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, ``lower`` and ``split`` only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    votes = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, _HASH_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        votes += bits.sum(axis=0, dtype=np.min_scalar_type(_HASH_BATCH_SIZE))
    majority = 2 * votes > len(words) - shingle_size + 1
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)
