"""Detect and remove benchmark contamination, including partial matches, case differences and typos.

The benchmark's q-gram index is broadcast so that documents can be searched without a shuffle. The benchmark
size is checked first, and if it is too large to broadcast, it is split into blocks. The documents are then
scanned once per block, only the matches are materialized, and these are joined back to the documents at the end.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.sql import aliased_columns
from reelyard.llm.arrays import slice_by_bytes
from reelyard.llm.corpus import TEXT_BYTES, pack_rows, unpack_rows
from reelyard.llm.qgram_filter import QGramIndex, MatchTolerance
from reelyard.llm.workers import make_arrow_udf
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import assign_range_partitions, running_aggregate
from reelyard.workspace import materialize_to_parquet

# The index uses about 16 bytes of memory per byte of benchmark text.
BLOCK_BYTES = 8 * 1024**2
SEARCH_BYTES = 512 * 1024

_DIGEST = f"unhex(sha2({TEXT_BYTES}, 256))"
_LEAKS_TYPE = "array<struct<item_id: long, start: long, end: long, edits: long>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "start", "end", "edits")])
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``leaks``, given a benchmark with ``item_id`` and ``text`` columns.

    Each leak contains the ``item_id``, the span's ``start`` and ``end`` in code points, and the edit distance
    (``edits``) of its best-matching window. Matching ignores case, punctuation and whitespace. Null and empty
    texts on either side never match. Duplicate benchmark rows count once, while different items with the same
    text are reported separately.
    """
    return _with_leaks(docs.select("doc_id", "text"), benchmark, tolerance, block_bytes)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows for which ``find_leaks`` reports a match, leaving the rest unchanged."""
    leaks_df = _with_leaks(pack_rows(docs, "text"), benchmark, tolerance, block_bytes)
    return unpack_rows(leaks_df.filter("size(leaks) = 0"))


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> DataFrame:
    """Replace the ``text`` column with a ``leaks`` column of benchmark matches."""
    items_df = benchmark.selectExpr("bigint(item_id) AS item_id", "text").filter(
        "text != ''"
    )
    if items_df.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0] <= block_bytes:
        return _search_block(docs, _broadcast_index(items_df, tolerance)).drop("text")

    match_dfs = []
    for block_df in _blocks(items_df, block_bytes):
        index_bc = _broadcast_index(block_df, tolerance)
        contaminated_df = _search_block(docs.select("text"), index_bc).filter(
            "size(leaks) > 0"
        )
        match_dfs.append(
            materialize_to_parquet(
                contaminated_df.selectExpr(f"{_DIGEST} AS digest", "leaks").distinct()
            )
        )
        index_bc.destroy()
    matches_by_digest = reduce(DataFrame.union, match_dfs).groupBy("digest")
    leaks_df = materialize_to_parquet(
        matches_by_digest.agg(
            *aliased_columns(leaks="sort_array(flatten(collect_list(leaks)))")
        )
    )
    joined_df = skew_aware_join(
        with_columns(docs, digest=_DIGEST), leaks_df, ["digest"], "left"
    )
    return with_columns(joined_df, leaks="nvl(leaks, array())").drop("text", "digest")


def _blocks(items_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate benchmark items and split them into blocks that exceed ``block_bytes`` by at most one item."""
    sort_cols = ["item_id", "text"]
    offsets_df = running_aggregate(
        assign_range_partitions(items_df.distinct(), [], sort_cols),
        [],
        sort_cols,
        "octet_length(text)",
        "offset",
    )
    offsets_df = materialize_to_parquet(
        with_columns(offsets_df, block=f"nvl(offset, 0) div {block_bytes}")
    )
    block_ids = offsets_df.select("block").distinct().collect()
    return [
        offsets_df.filter(f"block = {block_id}").select(*sort_cols)
        for (block_id,) in block_ids
    ]


def _broadcast_index(items_df: DataFrame, tolerance: MatchTolerance) -> Broadcast:
    unique_rows = dict.fromkeys(items_df.collect())
    index = QGramIndex([row.text for row in unique_rows], tolerance)
    return items_df.sparkSession.sparkContext.broadcast(
        ([row.item_id for row in unique_rows], index)
    )


def _search_block(docs: DataFrame, index_bc: Broadcast) -> DataFrame:
    def search(texts: pa.Array) -> pa.Array:
        item_ids, index = index_bc.value
        leaks = [[] for _ in range(len(texts))]
        for chunk in slice_by_bytes(texts, SEARCH_BYTES):
            windows = index.search(
                [text.decode(errors="replace") for text in texts[chunk].to_pylist()]
            )
            for text_idx, item_idx, *span in _merge_overlapping_windows(windows):
                leaks[chunk.start + text_idx].append((item_ids[item_idx], *span))
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    leaks_col = make_arrow_udf(docs.sparkSession, search, _LEAKS_TYPE)(
        F.expr(TEXT_BYTES)
    )
    return docs.withColumn("leaks", F.sort_array(leaks_col))


def _merge_overlapping_windows(windows: np.ndarray) -> list[list[int]]:
    """Merge overlapping windows for each (text, item) pair, keeping the minimum edit distance."""
    spans: list[list[int]] = []
    for text_idx, item_idx, start, end, edits in windows.tolist():
        if spans and spans[-1][:2] == [text_idx, item_idx] and start <= spans[-1][3]:
            spans[-1][3:] = max(spans[-1][3], end), min(spans[-1][4], edits)
        else:
            spans.append([text_idx, item_idx, start, end, edits])
    return spans
