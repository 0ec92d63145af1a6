"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the search, so any number of
exact duplicates costs no more to search than a single document.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelyard.functions.sql import aliased_columns
from reelyard.llm.corpus import TEXT_BYTES, TEXT_KEY, pack_rows, unpack_rows
from reelyard.llm.hamming_index import BITS, find_spanning_edges
from reelyard.llm.workers import make_arrow_udf
from reelyard.operators.columns import with_columns
from reelyard.operators.components import connected_components
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.joins import skew_aware_join
from reelyard.workspace import materialize_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, including duplicates. Only A to Z are
    lower-cased. A text shorter than a shingle is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``.
    Texts with no words all have fingerprint 0 and share a group. Null ids are ignored when choosing
    ``component_id``, which is null only if every id in the group is. Sharing an id does not by itself link rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    grouped = skew_aware_join(
        fingerprints,
        skew_aware_join(clusters, _select_representatives(clusters), ["root"]),
        ["code"],
    )
    return grouped.selectExpr(
        "doc_id", "code AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the minimum id, nulls last.

    Ties are broken by a hash of the text, then by a hash of all columns.
    """
    join_keys = ["doc_id", "text_key"]
    representatives = _select_representatives(
        _cluster_fingerprints(_compute_fingerprints(docs, shingle_words), max_distance)
    ).select("leader.*")
    rows = pack_rows(docs, "doc_id", f"{TEXT_KEY} AS text_key")
    # With non-null keys, the join can reuse the window's partitioning, so texts are shuffled only once.
    rows, representatives = (
        with_columns(df, doc_id="nvl(string(doc_id), '')")
        for df in (rows, representatives)
    )
    deduplicated = dedup_keep_first(
        with_columns(rows, row_key="xxhash64(string(row))"), join_keys, ["row_key"]
    )
    return unpack_rows(deduplicated.join(representatives, join_keys))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = make_arrow_udf(docs.sparkSession, fingerprint_batch, "long")(
        F.expr(TEXT_BYTES)
    )
    return materialize_to_parquet(
        docs.select(
            "doc_id", *aliased_columns(text_key=TEXT_KEY), fingerprint.alias("code")
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint (``code``) with its ``first`` document and the ``root`` of its component."""
    first_doc_sql = "min(struct(doc_id IS NULL AS unnamed, doc_id, text_key))"
    distinct_fingerprints = materialize_to_parquet(
        fingerprints.groupBy("code").agg(*aliased_columns(first=first_doc_sql))
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance), "a", "b"
    ).withColumnRenamed("node", "code")
    return with_columns(
        distinct_fingerprints.join(components, "code", "left"), root="nvl(root, code)"
    )


def _select_representatives(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("root").agg(*aliased_columns(leader="min(first)"))
