"""Validate the raw catalogue export and cast its string columns to their target types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.sql import every, literals, aliased_columns
from reelyard.operators import validation
from reelyard.operators.columns import with_columns
from reelyard.operators.filters import find_out_of_domain, keep_flag_value
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.normalize import text_to_bool
from reelyard.operators.ordering import (
    assign_range_partitions,
    rank_rows,
    running_aggregate,
)
from reelyard.operators.profile import stack_rows, value_counts
from reelyard.operators.sketches import approximate_quantiles
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.tables import METADATA_COLUMNS
from reelyard.workspace import materialize_to_parquet

REJECTED_ROWS = "metadata_rows"
FLAG_VALUES = ("True", "False")
NOT_ADULT = "adult = 'False'"
TYPES = {
    "id": "bigint",
    "budget": "bigint",
    "revenue": "double",
    "runtime": "double",
    "popularity": "double",
    "vote_average": "double",
    "vote_count": "bigint",
    "release_date": "date",
}
REQUIRED = ("budget",)
COLUMNS = (
    "id",
    "imdb_id",
    "title",
    "original_title",
    "tagline",
    "overview",
    "original_language",
    "belongs_to_collection",
    "genres",
    "spoken_languages",
    "production_companies",
    "production_countries",
    "budget",
    "revenue",
    "runtime",
    "popularity",
    "vote_average",
    "vote_count",
    "release_date",
    "video",
)


def find_corrupt_flags(raw: DataFrame) -> DataFrame:
    """Return rows with an invalid ``adult`` flag, which indicates a record split by an embedded newline."""
    return find_out_of_domain(raw, "adult", FLAG_VALUES)


def repair_split_rows(raw: DataFrame) -> DataFrame:
    """Merge rows split by a newline in ``overview``, recording the second fragment's ID as ``tail_row_id``.

    The head fragment has a valid ``adult`` flag and only nulls after ``overview``. The tail directly follows it,
    with the rest of the overview in ``adult`` and the remaining fields shifted left. Other rows are unchanged.
    """
    missing_columns = METADATA_COLUMNS[METADATA_COLUMNS.index("overview") + 1 :]
    shifted_columns = METADATA_COLUMNS[1 : len(missing_columns) + 1]
    empty_columns = METADATA_COLUMNS[len(missing_columns) + 1 :]
    has_valid_flag = f"adult IN ({literals(FLAG_VALUES)})"
    fragment_flags = aliased_columns(
        is_head=every(
            [has_valid_flag, *(f"{name} IS NULL" for name in missing_columns)]
        ),
        is_tail=every(
            [f"NOT {has_valid_flag}", *(f"{name} IS NULL" for name in empty_columns)]
        ),
    )
    partitioned = assign_range_partitions(
        raw.select("row_id", *fragment_flags), [], ["row_id"]
    )
    with_previous = running_aggregate(
        partitioned,
        [],
        ["row_id"],
        "struct(row_id, is_head)",
        "previous",
        aggregate=F.max,
    )
    split_pairs = materialize_to_parquet(
        with_previous.filter("is_tail AND previous.is_head").selectExpr(
            "row_id", "previous.row_id head"
        )
    )

    # Join each tail to both fragments, so one join both fills in the head row and marks the tail row for removal.
    tails = raw.join(split_pairs, "row_id").selectExpr(
        "struct(*) AS tail", "explode(array(head, row_id)) AS half"
    )
    joined = skew_aware_join(
        raw,
        materialize_to_parquet(tails).withColumnRenamed("half", "row_id"),
        ["row_id"],
        "left",
    )
    return with_columns(
        joined.filter("tail.row_id IS DISTINCT FROM row_id"),
        overview=r"if(tail IS NULL, overview, nvl(overview, '') || '\n' || tail.adult)",
        **{
            name: f"nvl({name}, tail.{source})"
            for name, source in zip(missing_columns, shifted_columns)
        },
        tail_row_id="tail.row_id",
    ).drop("tail")


def flag_counts(raw: DataFrame) -> DataFrame:
    """Return ranked value counts of ``adult`` over all rows and of ``video`` over non-adult rows."""
    flags = {
        "adult": {"flag_value": "adult"},
        "video": {"flag_value": f"if({NOT_ADULT}, video, NULL)"},
    }
    counts = value_counts(
        stack_rows(raw, "column_name", flags), "flag_value", by=["column_name"]
    )
    # Split rows put free text in a flag column, so its cardinality grows with the data. Avoid ranking in a single task.
    ranked = rank_rows(
        counts, ["column_name"], [F.desc("row_count"), "flag_value"], "frequency_rank"
    )
    return with_columns(ranked, frequency_rank="int(frequency_rank)")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the non-adult rows that fail validation, with all input columns and their ``problems``."""
    return validation.find_invalid_rows(raw.filter(NOT_ADULT), TYPES, REQUIRED)


def explode_validation_errors(rejected: DataFrame) -> DataFrame:
    """Return one row per validation error in the rejected rows."""
    return rejected.selectExpr("row_id", "inline_outer(problems)")


def clean_metadata(
    raw: DataFrame, strict: bool = False, quarantine: Quarantine | None = None
) -> DataFrame:
    """Validate and cast the non-adult rows, placing any lineage columns first.

    The adult filter runs first because it also removes split rows. In ``strict`` mode, any remaining invalid row
    raises an error. Otherwise invalid rows are dropped, and written to ``quarantine`` if one is given.
    """
    cast = validation.cast_strict if strict else validation.cast_valid
    typed = text_to_bool(
        cast(keep_flag_value(raw, "adult", "False"), TYPES, REQUIRED), "video"
    )
    if quarantine is not None and not strict:
        quarantine.put(REJECTED_ROWS, rejected_rows(raw))
    return typed.selectExpr(
        *(name for name in raw.columns if name not in METADATA_COLUMNS), *COLUMNS
    )


def estimate_quantiles(
    catalogue: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of budget, revenue, runtime and popularity. Zeros mean "unknown" and are excluded."""
    fields = ("budget", "revenue", "runtime", "popularity")
    positive_values = catalogue.select(
        *aliased_columns(**{name: f"if({name} > 0, {name}, NULL)" for name in fields})
    )
    return approximate_quantiles(positive_values, fields, percents)
