"""Profile scraped attributes and audit which values normalization keeps or drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions import values
from reelyard.functions.sql import aliased_columns
from reelyard.operators.columns import with_columns
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.records import (
    profile_attribute_nulls,
    explode_attributes,
    filter_by_keys,
    nest_attributes,
    merge_synonyms,
    set_attribute,
    with_synonym_candidates,
)
from reelyard.operators.sketches import distinct_estimate
from reelyard.plans.infobox import (
    ALTERNATE_TITLES,
    MAX_NULL_FRACTION,
    SYNONYMS,
    filter_film_records,
    deduplicate_films,
    pivot_dense_attributes,
    normalize_film_records,
)
from reelyard.workspace import checkpoint, materialize_to_parquet

MAX_SKIPPED_NAMES = 256


def alternate_titles(records: DataFrame) -> DataFrame:
    """Return one row per ``alt_titles`` entry of each film record, with the record's attribute count after nesting."""
    nested = nest_attributes(
        filter_by_keys(filter_film_records(records), any_of=ALTERNATE_TITLES),
        ALTERNATE_TITLES,
        "alt_titles",
    )
    titles_expr = values.unnest(values.attribute("alt_titles"))
    titles = explode_attributes(
        with_columns(nested, attribute_count="cardinality(attrs)", attrs=titles_expr)
    )
    return titles.select(
        "row_id",
        *aliased_columns(label="attribute", titles=values.as_strings("value")),
        "attribute_count",
    )


def merged_attributes(records: DataFrame) -> DataFrame:
    """Return one row per film record and attribute after merging synonyms, with each value's source attribute."""
    merged = merge_synonyms(
        with_synonym_candidates(filter_film_records(records), SYNONYMS), SYNONYMS
    )
    return explode_attributes(merged).select(
        "row_id",
        "attribute",
        *aliased_columns(
            source_attribute="nvl(get(contenders[attribute], 0), attribute)",
            value_text=values.as_text("value"),
        ),
    )


def overwritten_synonyms(records: DataFrame) -> DataFrame:
    """Return one row per film record and attribute overwritten by a synonym, with both values as strings."""
    candidates = with_synonym_candidates(
        filter_film_records(records), SYNONYMS
    ).selectExpr(
        "row_id", "attrs", "explode_outer(contenders) AS (target_attribute, names)"
    )
    overwritten = candidates.filter("cardinality(names) > 1").selectExpr(
        "*",
        "names[0] AS kept_attribute",
        "explode(slice(names, 2, cardinality(names))) AS lost_attribute",
    )
    return with_columns(
        overwritten, lost="attrs[lost_attribute]", kept="attrs[kept_attribute]"
    ).select(
        "row_id",
        "lost_attribute",
        "target_attribute",
        "kept_attribute",
        *aliased_columns(
            lost_text=values.as_text("lost"), kept_text=values.as_text("kept")
        ),
    )


def profile_sparsity(records: DataFrame, table_path: str | None = None) -> DataFrame:
    """Report how often each normalized attribute is null across deduplicated films, and whether cleaning keeps it.

    If ``table_path`` is given, also write the films there with one string column per retained attribute.
    """
    normalized = checkpoint(
        set_attribute(normalize_film_records(records), "imdb_id", "imdb_id")
    )
    films = deduplicate_films(normalized)
    null_profile = profile_attribute_nulls(
        films, MAX_NULL_FRACTION, names_from=normalized
    )
    if table_path is not None:
        pivot_dense_attributes(films, null_profile, values.for_display).write.parquet(
            table_path
        )
    return null_profile.withColumnRenamed("records", "films")


def detect_schema_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare film record counts per attribute between two scrapes, flagging added and removed attributes."""

    def explode_attribute_names(records: DataFrame, is_new: bool) -> DataFrame:
        # Append a null sentinel to every record, so its count gives the scrape's total number of film records.
        attribute_expr = "explode(array_append(map_keys(attrs), string(NULL)))"
        return filter_film_records(records).select(
            *aliased_columns(attribute=attribute_expr, is_new=str(is_new))
        )

    combined = explode_attribute_names(old, False).unionByName(
        explode_attribute_names(new, True)
    )
    counts = checkpoint(
        combined.groupBy("attribute").agg(
            *aliased_columns(
                old_count="count_if(NOT is_new)", new_count="count_if(is_new)"
            )
        )
    )
    totals = counts.filter("attribute IS NULL").selectExpr(
        "struct(old_count, new_count)"
    )
    return (
        counts.filter("attribute IS NOT NULL")
        .withColumn("sizes", totals.scalar())
        .select(
            *counts.columns,
            *aliased_columns(
                old_share="try_divide(old_count, sizes.old_count)",
                new_share="try_divide(new_count, sizes.new_count)",
                drift="CASE WHEN old_count = 0 THEN 'appeared' WHEN new_count = 0 THEN 'vanished' ELSE 'shared' END",
            ),
        )
    )


def suggest_synonyms(records: DataFrame) -> DataFrame:
    """For each film attribute, suggest the more frequent attribute that shares the most values with it, if any.

    Synonyms rarely co-occur, so candidates present in more than half of the attribute's records are excluded.
    """
    films = checkpoint(filter_film_records(records).select("attrs"))
    cooccurrences = materialize_to_parquet(
        _count_cooccurrences(
            films.selectExpr("map_keys(attrs) AS names"), "together_count"
        )
    )
    attribute_values = explode_attributes(films).filter(
        ~F.col("attribute").isin(_find_prunable_attributes(cooccurrences))
    )
    strings = attribute_values.select(
        "attribute", *aliased_columns(text=f"explode({values.as_strings('value')})")
    )
    inverted_index = (
        strings.groupBy(*aliased_columns(text="trim(text)"))
        .agg(*aliased_columns(names="collect_set(attribute)"))
        .filter("text != ''")
    )
    shared_counts = _count_cooccurrences(inverted_index, "shared_values")

    # Self-pairs hold each attribute's own distinct value count and record count.
    pairs = materialize_to_parquet(
        shared_counts.join(cooccurrences, ["attribute", "other"], "left").fillna(
            0, ["together_count"]
        )
    )
    totals = pairs.filter("attribute = other").select(
        "attribute", "together_count", "shared_values"
    )
    pair_stats = skew_aware_join(
        pairs, totals.toDF("attribute", "record_count", "value_count"), ["attribute"]
    )
    pair_stats = skew_aware_join(
        pair_stats, totals.toDF("other", "other_records", "other_values"), ["other"]
    )
    candidates = pair_stats.filter(
        "other_records > record_count AND 2 * together_count <= record_count"
    )
    return dedup_keep_first(
        candidates, ["attribute"], [F.desc("shared_values"), "other"]
    ).selectExpr(
        "attribute",
        "record_count",
        "value_count",
        "other AS suggested_attribute",
        "shared_values",
        "together_count",
    )


def _find_prunable_attributes(cooccurrences: DataFrame) -> list[str]:
    """Return the most frequent attributes that cannot appear on either side of a synonym suggestion.

    An attribute is prunable if every other attribute either has the same record count or co-occurs with it too
    often. At most ``MAX_SKIPPED_NAMES`` are returned; comparing the rest adds work but does not change the result.
    """
    totals = cooccurrences.filter("attribute = other").selectExpr(
        "attribute", "together_count AS record_count"
    )
    pair_stats = skew_aware_join(cooccurrences, totals, ["attribute"])
    pair_stats = skew_aware_join(
        pair_stats, totals.toDF("other", "other_records"), ["other"]
    )
    frequent_pairs = pair_stats.filter(
        "record_count != other_records AND 2 * together_count > least(record_count, other_records)"
    )
    frequent_pair_counts = frequent_pairs.groupBy("attribute", "record_count").agg(
        *aliased_columns(companions="count(*)")
    )
    tie_counts = totals.groupBy("record_count").agg(*aliased_columns(peers="count(*)"))
    prunable = skew_aware_join(
        frequent_pair_counts, tie_counts, ["record_count"]
    ).filter(f"companions + peers = {totals.count()}")
    return [
        row.attribute
        for row in prunable.orderBy(F.desc("record_count"), "attribute").take(
            MAX_SKIPPED_NAMES
        )
    ]


def _count_cooccurrences(name_sets: DataFrame, count_column: str) -> DataFrame:
    """Count the ``names`` sets containing each (``attribute``, ``other``) pair. Duplicate sets are exploded only once."""
    # Similar sets compress well as JSON strings. In an array, one extra name shifts the offsets of all the others.
    distinct_sets = name_sets.groupBy(
        *aliased_columns(names="to_json(sort_array(names))")
    ).agg(*aliased_columns(copies="count(*)"))
    distinct_sets = with_columns(
        distinct_sets, names="from_json(names, 'array<string>')"
    )
    # Sets are never empty. With an inner explode, Catalyst would parse each one again just to check that.
    pairs = with_columns(
        with_columns(distinct_sets, attribute="explode_outer(names)"),
        other="explode_outer(names)",
    )
    return pairs.groupBy("attribute", "other").agg(
        *aliased_columns(**{count_column: "sum(copies)"})
    )


def estimate_cardinality(records: DataFrame) -> DataFrame:
    """Return the exact ``text_count`` and approximate ``distinct_texts`` for each attribute."""
    texts = explode_attributes(records).select(
        "attribute", *aliased_columns(text=values.as_text("value"))
    )
    # Hash the values first, because the sketch ignores empty strings.
    hashed = texts.select(
        "attribute",
        *aliased_columns(text_hash="if(text IS NULL, NULL, xxhash64(text))"),
    )
    return hashed.groupBy("attribute").agg(
        *aliased_columns(
            text_count="count(text_hash)", distinct_texts=distinct_estimate("text_hash")
        )
    )
