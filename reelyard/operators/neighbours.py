"""Exact nearest neighbours of each item by shared members, such as films by their fans.

Only items that share a member are compared. The cost is dominated by members with a long posting list (the list
of items that a member belongs to):

* Long posting lists are split into tiles of bounded size, and the tile pairs are distributed across tasks.
* Hot members, those with the longest posting lists, generate no pairs to count. Each item records its hot members
  in a bitmask, and the masks give their exact contribution to any pair.

Items with too few members are filtered out before tiling. Most remaining pairs also share too few members, so pairs
are not shuffled individually. Each item receives an array of partners from each of its members, and its task counts
them and drops those below the threshold. Pairs that share only hot members need no aggregation: they are evaluated
from their masks within the tile, and only each mask's top partners are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.sql import (
    sql_call,
    sql_or,
    every,
    aliased_columns,
    quote_identifier,
)
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import rank_rows, top_per_group
from reelyard.operators.tiles import repartition_fixed
from reelyard.workspace import checkpoint, materialize_to_parquet

TILE_SIZE = 256
HOT_MEMBER_THRESHOLD = 1_000
MASK_BITS = 1_024
PAIRS_PER_TASK = 1_000_000
# A shuffled row of counts takes about as many bytes as this many integers in an array.
PARTNERS_PER_ROW = 4

_PAIR_COUNT_SQL = "nvl(sum(items / 2 * (items - 1)), 0)"


def nearest_neighbours(
    df: DataFrame,
    item: str,
    member: str,
    k: int,
    min_shared: int,
    tile_items: int = TILE_SIZE,
    giant_items: int = HOT_MEMBER_THRESHOLD,
    mask_bits: int = MASK_BITS,
) -> DataFrame:
    """Return the top ``k`` ``neighbour`` rows for each ``item`` by Jaccard ``similarity``.

    Ties go to the lowest neighbour, and pairs must have at least ``min_shared`` members in common. The
    ``mask_bits`` longest posting lists with more than ``giant_items`` items are counted with bitmasks, and the
    rest in tiles. These two parameters and ``tile_items`` affect how the work is partitioned, never the result.
    """
    edges = checkpoint(
        df.select(
            *aliased_columns(
                item=quote_identifier(item), member=quote_identifier(member)
            )
        )
        .dropna()
        .distinct()
    )
    posting_lists = materialize_to_parquet(_find_long_posting_lists(edges, 1))
    long_posting_lists = materialize_to_parquet(
        posting_lists.filter(f"items > {tile_items}")
    )
    hot_members = (
        long_posting_lists.filter(f"items > {giant_items}")
        .orderBy(F.desc("items"), "member")
        .limit(mask_bits)
    )
    n_hot_members, n_hot_pairs = hot_members.selectExpr(
        "count(*)", _PAIR_COUNT_SQL
    ).first()
    n_pairs = posting_lists.selectExpr(_PAIR_COUNT_SQL).first()[0] - n_hot_pairs
    bit_positions = hot_members.selectExpr(
        "member", "row_number() OVER (ORDER BY items, member) - 1 AS bit"
    )
    edges_with_bits = (
        edges.join(F.broadcast(bit_positions), "member", "left")
        if n_hot_members
        else with_columns(edges, bit="int(NULL)")
    )

    mask = {
        f"mask_{word}": f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0))"
        for word in range(-(-n_hot_members // 64))
    }
    items = materialize_to_parquet(
        edges_with_bits.groupBy("item")
        .agg(*aliased_columns(size="count(*)", **mask))
        .filter(f"size >= {min_shared}")
    )
    n_items = items.count()
    by_size = rank_rows(items, [], [F.desc("size"), "item"], "rank")
    ranked_items = materialize_to_parquet(
        with_columns(by_size, rank="int(rank)") if n_items < 2**31 else by_size
    )
    non_hot_edges = skew_aware_join(
        edges_with_bits.filter("bit IS NULL"), ranked_items, ["item"]
    ).selectExpr("member", "rank AS item", *mask)

    partners = _collect_frequent_partners(
        _build_tile_pairs(non_hot_edges, long_posting_lists, tile_items), [*mask]
    )
    scored_pairs = _score_pairs(
        _count_shared_members(partners, n_pairs, n_items).filter(
            f"shared >= {min_shared}"
        ),
        ranked_items,
    )
    top_neighbours = _top_k_neighbours(scored_pairs, k)
    if n_hot_members < max(min_shared, 1):
        return top_neighbours
    candidates = top_neighbours.unionByName(
        _top_k_neighbours(
            _find_hot_member_candidates(
                items, [*mask], k, max(min_shared, 1), tile_items
            ),
            k,
        )
    )
    return _top_k_neighbours(
        candidates.groupBy("item", "neighbour").agg(
            *aliased_columns(shared="max(shared)", similarity="max(similarity)")
        ),
        k,
    )


def _top_k_neighbours(scored_pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        scored_pairs, ["item"], [F.desc("similarity"), "neighbour"], k, "place"
    )


def _find_long_posting_lists(edges: DataFrame, tile_items: int) -> DataFrame:
    return (
        edges.groupBy("member")
        .agg(*aliased_columns(items="count(*)"))
        .filter(f"items > {tile_items}")
    )


def _shared_hot_members_sql(mask: Sequence[str]) -> str:
    return " + ".join(f"bit_count(x.{word} & y.{word})" for word in mask) or "0"


def _build_tile_pairs(
    edges: DataFrame, long_posting_lists: DataFrame, tile_items: int
) -> DataFrame:
    """Return each unordered pair of a ``member``'s tiles as ``xs`` and ``ys``. ``diagonal`` flags self-pairs."""
    edges_with_counts = skew_aware_join(edges, long_posting_lists, ["member"], "left")
    tiled = with_columns(
        edges_with_counts, tiles=f"int(ceil(nvl(items, 1) / {tile_items}))"
    )
    replicated = tiled.selectExpr(
        "member",
        f"{sql_call('struct', edges.drop('member').columns)} AS entry",
        "pmod(hash(item), tiles) AS own",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    partition_keys = ("member", "low", "high")
    partitioned = repartition_fixed(
        with_columns(replicated, low="least(own, other)", high="greatest(own, other)"),
        partition_keys,
    )
    tile_pairs = partitioned.groupBy(*partition_keys).agg(
        *aliased_columns(
            xs="collect_list(entry) FILTER (WHERE own = low)",
            ys="collect_list(entry) FILTER (WHERE own = high)",
        )
    )
    return tile_pairs.selectExpr("member", "low = high AS diagonal", "xs", "ys")


def _collect_frequent_partners(tiles: DataFrame, mask: Sequence[str]) -> DataFrame:
    """Return each rank ``a`` in a tile pair with its ``partners``, the items that have a smaller rank number.

    ``giants`` holds the number of hot members shared with each partner. Each pair is assigned to its less frequent
    item, so an item with nearly all members has very few partners to count.
    """
    directed_tiles = tiles.selectExpr(
        "stack(2, xs, ys, if(diagonal, NULL, ys), xs) AS (xs, ys)"
    )
    directed_tiles = with_columns(
        directed_tiles.filter("xs IS NOT NULL"), ys="sort_array(ys)"
    )
    candidates = directed_tiles.selectExpr("explode(xs) AS x", "ys").filter(
        "get(ys, 0).item < x.item"
    )
    candidates = with_columns(candidates, ys="filter(ys, y -> y.item < x.item)")
    has_hot_members = sql_or(f"x.{word} != 0" for word in mask)
    hot_counts_expr = f"if({has_hot_members}, transform(ys, y -> {_shared_hot_members_sql(mask)}), NULL)"
    return candidates.select(
        *aliased_columns(a="x.item", partners="ys.item", giants=hot_counts_expr)
    )


def _count_shared_members(
    partners: DataFrame, n_pairs: float, n_items: int
) -> DataFrame:
    """Count the members ``shared`` by ranks ``a`` and ``b``, from arrays totalling at most ``n_pairs`` partners."""
    n_partitions = int(partners.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_distinct_pairs = min(n_pairs, n_items * (n_items - 1) / 2)
    # Shuffle the arrays unless there are so few items that each task's partial counts of all pairs would be smaller.
    if n_pairs < PARTNERS_PER_ROW * n_partitions * max_distinct_pairs:
        # Each task then holds both the partial and final aggregates, so use at least twice as many partitions.
        partners = partners.repartition(
            max(2 * n_partitions, ceil(max_distinct_pairs / PAIRS_PER_TASK)), "a"
        )
    # The arrays are never empty. With an inner explode, Catalyst would recompute each one to check for emptiness.
    pairs = partners.selectExpr(
        "a", "giants", "posexplode_outer(partners) AS (place, b)"
    )
    return pairs.groupBy("a", "b").agg(
        *aliased_columns(shared="count(*) + nvl(max(giants[place]), 0)")
    )


def _score_pairs(counts: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Map rank pairs to ``item`` and ``neighbour`` rows in both directions, with their Jaccard similarity."""
    items_a = ranked_items.selectExpr("rank AS a", "item AS item_a", "size AS size_a")
    items_b = ranked_items.selectExpr("rank AS b", "item AS item_b", "size AS size_b")
    # The counts are already partitioned by the less frequent item, and a plain join reuses that partitioning.
    return skew_aware_join(counts.join(items_a, "a"), items_b, ["b"]).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, neighbour)",
        "shared",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def _find_hot_member_candidates(
    items: DataFrame, mask: Sequence[str], k: int, min_shared: int, tile_items: int
) -> DataFrame:
    """Find candidate pairs that may share only hot members.

    Among the items that share a given number of hot members with an item, the smallest are the most similar, so
    only the ``k`` smallest can reach its top ``k``. Additional shared members only raise their similarity, and the
    tiles also produce those pairs with full counts. Items with equal masks are therefore compared as one class.
    """
    eligible_items = items.filter(
        " + ".join(f"bit_count({word})" for word in mask) + f" >= {min_shared}"
    )
    smallest_items = top_per_group(
        eligible_items, mask, ["size", "item"], k + 1, "place"
    )
    candidates_expr = "collect_list(struct(item AS neighbour, size AS size_b))"
    mask_classes = smallest_items.groupBy(*mask).agg(
        *aliased_columns(item="min(item)", offer=candidates_expr)
    )
    is_bit_set = f"getbit({sql_call('array', mask)}[int(bit div 64)], bit % 64) = 1"
    mask_classes = materialize_to_parquet(
        with_columns(
            mask_classes,
            bits=f"filter(sequence(0, {64 * len(mask) - 1}), bit -> {is_bit_set})",
        )
    )

    same_class_candidates = mask_classes.selectExpr(
        "item AS class", "size(bits) AS shared", "offer"
    )
    candidates = _find_class_candidates(
        mask_classes, mask, min_shared, tile_items
    ).unionByName(same_class_candidates)
    candidates = candidates.selectExpr(
        "class", "bigint(shared) AS shared", "inline(offer)"
    )
    top_candidates = top_per_group(
        candidates, ["class", "shared"], ["size_b", "neighbour"], k + 1, "place"
    )
    items_with_class = skew_aware_join(
        eligible_items, mask_classes.selectExpr(*mask, "item AS class"), mask
    )
    pairs = skew_aware_join(items_with_class, top_candidates, ["class"]).filter(
        "item != neighbour"
    )
    return pairs.selectExpr(
        "item", "neighbour", "shared", "shared / (size + size_b - shared) AS similarity"
    )


def _find_class_candidates(
    mask_classes: DataFrame, mask: Sequence[str], min_shared: int, tile_items: int
) -> DataFrame:
    """Return, per ``class``, the candidates (``offer``) of every other class with enough ``shared`` hot members.

    Two classes are paired in the posting list of their first common hot member. That is never one of a mask's last
    ``min_shared - 1`` set bits, and since bits are ordered by posting list length, each class skips its longest lists.
    """
    edges = with_columns(
        mask_classes, member=f"explode(slice(bits, 1, size(bits) - {min_shared - 1}))"
    ).drop("bits")
    is_first_shared_member = every(
        f"(member < {64 * word_index} OR x.{word} & y.{word}"
        f" & if(member div 64 = {word_index}, ~shiftleft(-1L, member % 64), -1L) = 0)"
        for word_index, word in enumerate(mask)
    )
    tiles = _build_tile_pairs(
        edges, _find_long_posting_lists(edges, tile_items), tile_items
    )
    candidates = with_columns(
        with_columns(tiles, x="explode(xs)"), y="explode(ys)"
    ).filter("x.item < y.item OR NOT diagonal")
    pairs = with_columns(candidates, shared=_shared_hot_members_sql(mask))
    return pairs.filter(
        f"shared >= {min_shared} AND {is_first_shared_member}"
    ).selectExpr(
        "shared", "stack(2, x.item, y.offer, y.item, x.offer) AS (class, offer)"
    )
