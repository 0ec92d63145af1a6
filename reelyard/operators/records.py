"""Operators on record DataFrames, which hold an ``attrs`` map plus any columns that locate a record in its source."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame

from reelyard.functions import values
from reelyard.functions.sql import (
    sql_call,
    literal,
    literals,
    aliased_columns,
    quote_identifiers,
)
from reelyard.operators.aggregates import MAX_COLUMNS, distinct_values
from reelyard.operators.columns import with_columns, rename_columns
from reelyard.workspace import checkpoint

Synonyms = Mapping[str, Sequence[str]]
"""Maps each canonical attribute name to its synonyms, highest precedence first."""


def filter_by_keys(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Filter records by the presence or absence of attributes. Values are ignored; a JSON null counts as present."""
    return records.filter(values.has_attributes(any_of, all_of, none_of))


def explode_attributes(records: DataFrame) -> DataFrame:
    """Explode ``attrs`` into ``attribute`` and ``value`` columns, with one row per record and attribute."""
    # With an inner explode, Catalyst would add an emptiness check that recomputes the map.
    entries = records.selectExpr(
        *_non_attribute_columns(records), "explode_outer(attrs) AS (attribute, value)"
    )
    return entries.filter("attribute IS NOT NULL")


def records_to_table(
    records: DataFrame,
    keys: Sequence[str] | None = None,
    cell: Callable[[str], str] = values.or_null,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Flatten ``attrs`` into one column per attribute. Missing attributes and JSON nulls become null.

    If ``keys`` is omitted, an initial pass discovers the names. ``cell`` converts each value for its column. Spark
    column names are case-insensitive, so later names that collide get the suffix ``_2``, ``_3`` and so on.
    """
    if keys is None:
        keys = distinct_values(explode_attributes(records), "attribute", max_columns)
    if not keys:
        return records.drop("attrs")
    metadata_columns = [name for name in records.columns if name != "attrs"]
    # Extract all values in one pass per record. A lookup per column would scan the map every time.
    json_expr = f"to_json(transform_values(attrs, (name, value) -> {cell('value')}))"
    wide_df = records.selectExpr(
        *quote_identifiers(metadata_columns),
        f"json_tuple({json_expr}, {literals(keys)})",
    )
    return wide_df.toDF(*_deduplicate_names([*metadata_columns, *keys]))


def set_attribute(records: DataFrame, name: str, expression: str) -> DataFrame:
    """Add or replace a string attribute in every record. A null SQL result is stored as a JSON null."""
    entry = f"map({literal(name)}, {values.string_cell(expression)})"
    return with_columns(
        records,
        attrs=f"map_concat(map_filter(attrs, (name, value) -> name != {literal(name)}), {entry})",
    )


def nest_attributes(records: DataFrame, keys: Sequence[str], into: str) -> DataFrame:
    """Move the given attributes into one nested attribute. Records with none of them are unchanged."""
    extracted_df = with_columns(
        records,
        _moved=f"map_filter(attrs, (name, value) -> name IN ({literals(keys)}))",
    )
    remaining_attrs = (
        f"map_filter(attrs, (name, value) -> name NOT IN ({literals([*keys, into])}))"
    )
    merged_attrs = (
        f"map_concat({remaining_attrs}, map({literal(into)}, {values.nest('_moved')}))"
    )
    return extracted_df.selectExpr(
        *_non_attribute_columns(records),
        f"if(cardinality(_moved) > 0, {merged_attrs}, attrs) AS attrs",
    )


def get_synonym_precedence(synonyms: Synonyms, target: str) -> tuple[str, ...]:
    """Return an attribute's source names in precedence order, with the canonical name last."""
    return (*synonyms.get(target, ()), target)


def merge_synonyms(records: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Set each canonical attribute from the highest-precedence name present. Values are never combined."""
    source_names = literals(
        name for target in synonyms for name in get_synonym_precedence(synonyms, target)
    )
    canonical_attrs = sql_call(
        "map",
        (
            f"{literal(target)}, {values.attribute(*get_synonym_precedence(synonyms, target))}"
            for target in synonyms
        ),
    )
    return with_columns(
        records,
        attrs=f"""map_concat(
            map_filter(attrs, (name, value) -> name NOT IN ({source_names})),
            map_filter({canonical_attrs}, (name, value) -> value IS NOT NULL))""",
    )


def with_synonym_candidates(records: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Add ``contenders``, a map from each canonical attribute to the source names present, in precedence order."""
    entries = (
        f"{literal(target)}, filter(array({literals(get_synonym_precedence(synonyms, target))}), n -> attrs[n] IS NOT NULL)"
        for target in synonyms
    )
    return with_columns(records, contenders=sql_call("map", entries))


def profile_schema(records: DataFrame, **subsets: str) -> DataFrame:
    """Count records by attribute and value type.

    Each keyword argument adds a named count of the records that satisfy its SQL condition.
    """
    entries = explode_attributes(records.select("attrs", *aliased_columns(**subsets)))
    counts = aliased_columns(
        record_count="count(*)", **{name: f"count_if({name})" for name in subsets}
    )
    return entries.groupBy(
        "attribute", *aliased_columns(kind=values.kind("value"))
    ).agg(*counts)


def profile_attribute_nulls(
    records: DataFrame, max_null_ratio: float = 0.9, names_from: DataFrame | None = None
) -> DataFrame:
    """Return each attribute's ``null_count`` and ``kept`` flag, with the total number of ``records``.

    Missing attributes and JSON nulls count as null. ``kept`` is true if the null ratio is below ``max_null_ratio``.
    Attributes found in ``names_from`` are also listed.
    """
    # Append a sentinel entry with a null name to every record, so the same aggregation also counts the records.
    non_null_flags = f"transform(map_entries(attrs), e -> struct(e.key AS attribute, {values.has_value('e.value')} AS filled))"
    entries = records.selectExpr(
        f"inline(array_append({non_null_flags}, struct(string(NULL) AS attribute, true AS filled)))"
    )
    if names_from is not None:
        entries = entries.unionByName(
            explode_attributes(names_from).select("attribute"), allowMissingColumns=True
        )
    counts = checkpoint(
        entries.groupBy("attribute").agg(*aliased_columns(filled="count_if(filled)"))
    )
    total_records = counts.filter("attribute IS NULL").select("filled").scalar()
    metrics = aliased_columns(
        null_count="records - filled",
        kept=f"records - filled < records * {max_null_ratio}BD",
    )
    return (
        counts.filter("attribute IS NOT NULL")
        .withColumn("records", total_records)
        .select("attribute", "records", *metrics)
    )


def match_keys_to_lookup(
    records: DataFrame, lookup: DataFrame, name_column: str
) -> DataFrame:
    """Return the lookup rows whose name matches an attribute, with that attribute's record count."""
    counts = (
        explode_attributes(records)
        .groupBy("attribute")
        .agg(*aliased_columns(record_count="count(*)"))
    )
    return rename_columns(lookup, {name_column: "attribute"}).join(counts, "attribute")


def _non_attribute_columns(records: DataFrame) -> list[str]:
    return quote_identifiers(name for name in records.columns if name != "attrs")


def _deduplicate_names(names: Iterable[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate and candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())
