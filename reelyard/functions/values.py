"""Accessors for semi-structured records.

A record is stored in an ``attrs`` column that maps attribute names to string-encoded values, called cells.
Strings are prefixed with one space. All other values are stored as JSON, which never starts with a space.
This distinguishes a missing attribute (SQL null), a JSON null (``null``), the number 7 and the string "7".

Spark's VARIANT type could represent the same data, but it decodes strings with the JVM's default charset,
which silently corrupts all non-ASCII text on machines with a non-UTF-8 locale.
"""

from __future__ import annotations

from collections.abc import Sequence

from reelyard.functions.sql import bind, sql_call, sql_or, every, literal

ATTRS_TYPE = "map<string, string>"

# Maps a cell's first character to its JSON type. Any other character indicates a number.
_JSON_TYPE_BY_PREFIX = {
    " ": "string",
    "[": "list",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Match the opening quote of an object value or list item. These can also match a closing quote, which is
# harmless because the inserted space then falls between tokens. They never match an escaped quote.
_VALUE_QUOTE = r':\s*"'
_ITEM_QUOTE = r'[\[,]\s*"'


def mark_strings(json_text: str) -> str:
    """Prefix string values in JSON objects with a space so the JSON can be parsed into cells."""
    return f"regexp_replace({json_text}, {literal(_VALUE_QUOTE)}, '$0 ')"


def as_attrs(parsed_map: str) -> str:
    """Convert parsed ``mark_strings`` output to a record, encoding nulls to distinguish them from missing keys."""
    return f"transform_values({parsed_map}, (name, cell) -> coalesce(cell, 'null'))"


def string_cell(text: str) -> str:
    """Encode a string as a cell. Null input becomes a JSON null."""
    return f"coalesce(' ' || {text}, 'null')"


def nest(attrs: str) -> str:
    """Serialize a record into a single ``object`` cell."""
    value = (
        f"if(startswith(entry.value, ' '), {_json_string('entry.value')}, entry.value)"
    )
    entries = f"transform(map_entries({attrs}), entry -> {_json_string('entry.key')} || ':' || {value})"
    return f"'{{' || array_join({entries}, ',') || '}}'"


def unnest(cell: str) -> str:
    """Parse an ``object`` cell into a record."""
    return as_attrs(f"from_json({cell}, '{ATTRS_TYPE}')")


def attribute(*names: str) -> str:
    """Return the cell for the first of ``names`` present in the record, even if it is a JSON null."""
    return sql_call("coalesce", (f"attrs[{literal(name)}]" for name in names))


def has_attribute(name: str) -> str:
    """Check whether the record has the attribute, regardless of its value."""
    return f"(attrs[{literal(name)}] IS NOT NULL)"


def has_attributes(
    any_of: Sequence[str] = (), all_of: Sequence[str] = (), none_of: Sequence[str] = ()
) -> str:
    """Check that the record has at least one of ``any_of`` (if given), all of ``all_of`` and none of ``none_of``."""
    conditions = [sql_or(map(has_attribute, any_of))] if any_of else []
    conditions += [has_attribute(name) for name in all_of]
    conditions += [f"NOT {has_attribute(name)}" for name in none_of]
    return every(conditions)


def has_value(cell: str) -> str:
    """Check that the cell is neither missing nor a JSON null."""
    return f"(coalesce({cell}, 'null') != 'null')"


def or_null(cell: str) -> str:
    """Convert a JSON null to a SQL null, leaving other cells unchanged."""
    return bind("cell", cell, "if(cell = 'null', NULL, cell)")


def kind(cell: str) -> str:
    """Return the cell's JSON type, or SQL null if the cell is missing.

    The type is one of ``string``, ``list``, ``number``, ``boolean``, ``object`` or ``null``.
    """
    cases = " ".join(
        f"WHEN startswith({cell}, '{prefix}') THEN '{name}'"
        for prefix, name in _JSON_TYPE_BY_PREFIX.items()
    )
    return f"CASE {cases} WHEN {cell} IS NOT NULL THEN 'number' END"


def as_string(cell: str) -> str:
    """Decode a string cell. Return null for other types."""
    return f"if(startswith({cell}, ' '), substr({cell}, 2), NULL)"


def as_strings(cell: str) -> str:
    """Return a list's string items in order, or wrap a single string in an array. Return null for other types."""
    return _case_by_type(cell, f"array(substr({cell}, 2))", _extract_list_strings(cell))


def as_text(cell: str) -> str:
    """Return a string as is, or join a list's string items with a space. Return null for other types."""
    return _case_by_type(
        cell, f"substr({cell}, 2)", f"array_join({_extract_list_strings(cell)}, ' ')"
    )


def as_text_or_empty(cell: str) -> str:
    """Like ``as_text``, but return an empty string for other types, so only missing or null values yield null."""
    return f"coalesce({as_text(cell)}, if({has_value(cell)}, '', NULL))"


def for_display(cell: str) -> str:
    """Format a cell for display: strings as is, JSON null as SQL null, and other values as plain JSON."""
    plain_json = f"regexp_replace({cell}, {literal(f'({_VALUE_QUOTE}) ')}, '$1')"
    return f"CASE WHEN startswith({cell}, ' ') THEN substr({cell}, 2) WHEN {cell} != 'null' THEN {plain_json} END"


def _case_by_type(cell: str, string_expr: str, list_expr: str) -> str:
    return f"CASE WHEN startswith({cell}, ' ') THEN {string_expr} WHEN startswith({cell}, '[') THEN {list_expr} END"


def _extract_list_strings(cell: str) -> str:
    items = f"from_json(regexp_replace({cell}, {literal(_ITEM_QUOTE)}, '$0 '), 'array<string>')"
    return f"transform(filter({items}, item -> startswith(item, ' ')), item -> substr(item, 2))"


def _json_string(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"
