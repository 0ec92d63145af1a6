"""Normalize the catalogue's list columns into lookup and link tables for analysis in plain SQL.

A cell holds one entry, such as ``{'id': 501, 'name': 'Drama'}``, or a list of entries in square brackets. The format
is not JSON: strings use single or double quotes, backslash is not an escape character, and null is ``None``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelyard.functions.sql import bind, literal, aliased_columns
from reelyard.operators.columns import with_column_once
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.profile import stack_rows
from reelyard.sinks.quarantine import Quarantine
from reelyard.workspace import run_concurrently, materialize_to_parquet

LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "belongs_to_collection",
)
LOOKUP_TABLE = "list_entries"
LINK_TABLE = "movie_entries"
UNREADABLE_CELLS = "list_cells"

# Cell grammar. Possessive quantifiers keep matching linear and avoid stack overflows on long lists.
_TEXT = """(?:'[^']*+'|"[^"]*+")"""
_FIELD = rf"({_TEXT}) *+: *+({_TEXT}|[0-9]++|None)"
_ENTRY = rf"\{{ *+(?:{_FIELD}(?: *+, *+{_FIELD})*+)?+ *+\}}"
_CELL = rf"\A *+(?:{_ENTRY}|\[ *+(?:{_ENTRY}(?: *+, *+{_ENTRY})*+)?+ *+\]) *+\z"

_ENTRY_KEY = ["list_name", "entry_key"]


def write_link_tables(movies: DataFrame, output_dir: str) -> DataFrame:
    """Write the lookup and link tables, and return each link with its entry's name and ``film_count``.

    Entries are keyed by ID, falling back to code, and skipped if they have neither. Links are deduplicated by film
    and key, keeping the first position. Conflicting names resolve to the minimum. Malformed cells are quarantined.
    """
    spark = movies.sparkSession
    cells = stack_rows(
        movies,
        "list_name",
        {name: {"cell": name} for name in LIST_COLUMNS},
        keep=["kaggle_id"],
    )
    entries_expr = f"transform(regexp_extract_all(cell, {literal(_ENTRY)}, 0), entry -> {_key_and_name_sql('entry')})"
    entries_or_null_expr = f"if(cell RLIKE {literal(_CELL)}, {entries_expr}, NULL)"
    parsed = materialize_to_parquet(
        with_column_once(
            cells.filter("cell IS NOT NULL"), "entries", entries_or_null_expr
        )
    )

    exploded = parsed.selectExpr(
        "kaggle_id", "list_name", "posexplode(entries) AS (place, entry)"
    )
    keyed_entries = exploded.selectExpr("*", "entry.*").filter("entry_key IS NOT NULL")
    links = keyed_entries.groupBy("kaggle_id", *_ENTRY_KEY).agg(
        *aliased_columns(entry_no="min(place) + 1", entry_name="min(entry_name)")
    )
    lookup = links.groupBy(*_ENTRY_KEY).agg(
        *aliased_columns(entry_name="min(entry_name)", film_count="count(*)")
    )

    def write_and_reload(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(table.schema).parquet(f"{output_dir}/{name}")

    stored_links, stored_lookup, _ = run_concurrently(
        spark,
        lambda: write_and_reload(links.drop("entry_name"), LINK_TABLE),
        lambda: write_and_reload(lookup, LOOKUP_TABLE),
        lambda: Quarantine.under(spark, output_dir).put(
            UNREADABLE_CELLS, parsed.filter("entries IS NULL").drop("entries")
        ),
    )
    return skew_aware_join(stored_links, stored_lookup, _ENTRY_KEY)


def _key_and_name_sql(entry: str) -> str:
    def extract_group_sql(group: int) -> str:
        unquoted_expr = "CASE WHEN part RLIKE '^[0-9]' THEN part WHEN part != 'None' THEN substr(part, 2, length(part) - 2) END"
        return f"transform(reverse(regexp_extract_all({entry}, {literal(_FIELD)}, {group})), part -> {unquoted_expr})"

    def get_field_sql(name: str) -> str:
        return f"get(contents, int(array_position(names, '{name}')) - 1)"

    struct_expr = f"named_struct('entry_key', nvl({get_field_sql('id')}, {get_field_sql('code')}), 'entry_name', {get_field_sql('name')})"
    return bind(
        "names",
        extract_group_sql(1),
        bind("contents", extract_group_sql(2), struct_expr),
    )
