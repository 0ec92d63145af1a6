"""Set similarity self-join using prefix and positional filtering (Xiao et al., WWW 2008).

When every set is sorted by ascending element frequency, two similar sets must share an element in their
prefixes. Only prefix elements generate candidate pairs, so an element that occurs in a third of all sets, and
therefore sorts to the end of each, generates none. The result is exact, and identical sets are deduplicated
before the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelyard.functions.sql import aliased_columns, quote_identifier
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.tiles import expand_matches
from reelyard.workspace import checkpoint

SETS_PER_SALT = 1_000


def find_similar_sets(
    df: DataFrame, id_column: str, set_column: str, threshold: float
) -> DataFrame:
    """Return the pairs ``id_a < id_b`` whose sets have a Jaccard ``similarity`` of at least ``threshold``.

    Sets must be non-empty arrays without duplicates. ``shared`` is the size of a pair's intersection.
    """
    rows = df.select(
        *aliased_columns(
            id=quote_identifier(id_column),
            elements=f"sort_array({quote_identifier(set_column)})",
        )
    )
    rows = checkpoint(with_columns(rows, digest="unhex(md5(to_json(elements)))"))
    distinct_sets = checkpoint(
        rows.groupBy("digest", "elements").agg(*aliased_columns(copies="count(*)"))
    )

    pairs = _find_candidate_pairs(distinct_sets, f"{threshold}BD")
    for side in "ab":
        pairs = skew_aware_join(
            pairs,
            distinct_sets.selectExpr(
                f"digest AS {side}", f"elements AS elements_{side}"
            ),
            [side],
        )
    overlaps = with_columns(
        pairs, shared="cardinality(array_intersect(elements_a, elements_b))"
    )
    similar_pairs = overlaps.selectExpr(
        "a",
        "b",
        "shared",
        "shared / (cardinality(elements_a) + cardinality(elements_b) - shared) AS similarity",
    ).filter(f"similarity >= {threshold}")
    identical_pairs = distinct_sets.filter("copies > 1").select(
        *aliased_columns(
            a="digest", b="digest", shared="cardinality(elements)", similarity="1D"
        )
    )

    rows_a, rows_b = (
        rows.selectExpr(f"digest AS {side}", f"id AS one_of_{side}") for side in "ab"
    )
    matches = expand_matches(
        similar_pairs.unionByName(identical_pairs), rows_a, ["a"], rows_b, ["b"]
    )
    return matches.filter("a != b OR one_of_a < one_of_b").select(
        *aliased_columns(
            id_a="least(one_of_a, one_of_b)", id_b="greatest(one_of_a, one_of_b)"
        ),
        "shared",
        "similarity",
    )


def _find_candidate_pairs(distinct_sets: DataFrame, threshold: str) -> DataFrame:
    """Return the digest pairs that pass the prefix and positional filters, with the smaller set as ``a``."""
    entries = distinct_sets.selectExpr(
        "digest", "cardinality(elements) AS size", "explode(elements) AS element"
    )
    shared_elements = (
        entries.groupBy("element")
        .agg(*aliased_columns(frequency="count(*)"))
        .filter("frequency > 1")
    )
    # ``remaining`` counts this element and the more frequent ones: an upper bound on the overlap from this position.
    ranked_entries = with_columns(
        skew_aware_join(entries, shared_elements, ["element"]),
        remaining="row_number() OVER (PARTITION BY digest ORDER BY frequency DESC, element DESC)",
        salts=f"int(ceil(frequency / {SETS_PER_SALT}))",
    )
    prefixes = checkpoint(ranked_entries.filter(f"remaining >= {threshold} * size"))

    index_prefixes = prefixes.filter(
        f"remaining * (1 + {threshold}) >= 2 * {threshold} * size"
    ).select(
        "element",
        *aliased_columns(
            salt="pmod(hash(digest), salts)",
            a="digest",
            size_a="size",
            remaining_a="remaining",
        ),
    )
    probe_prefixes = prefixes.select(
        "element",
        *aliased_columns(
            salt="explode(sequence(0, salts - 1))",
            b="digest",
            size_b="size",
            remaining_b="remaining",
        ),
    )
    candidates = skew_aware_join(
        probe_prefixes, index_prefixes.hint("merge"), ["element", "salt"]
    ).filter(
        f"""(size_a < size_b OR (size_a = size_b AND a < b))
        AND least(remaining_a, remaining_b) * (1 + {threshold}) >= {threshold} * (size_a + size_b)"""
    )
    return candidates.select("a", "b").distinct()
