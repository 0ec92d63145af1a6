"""Record linkage: audit the IMDb ID join for dropped rows, fan-out and false matches, and rematch unmatched films."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from reelyard.functions import values
from reelyard.functions.sql import aliased_columns
from reelyard.operators.columns import with_columns
from reelyard.operators.components import connected_components
from reelyard.operators.filters import date_conflict, filter_not_null
from reelyard.operators.fuzzy import edit_distance_join
from reelyard.operators.joins import skew_aware_join, left_enrich
from reelyard.operators.profile import row_counts, value_counts
from reelyard.operators.records import filter_by_keys
from reelyard.operators.validation import valid_types_condition
from reelyard.plans import infobox
from reelyard.plans.catalogue import NOT_ADULT, REQUIRED, TYPES, clean_metadata
from reelyard.plans.movies import BAD_MATCH_RULE, match_sources
from reelyard.workspace import checkpoint, run_concurrently

MAX_TITLE_DISTANCE = 2


def stage_counts(records: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Return the ``row_count`` after each ``stage`` of the movies pipeline, parsing the scraped records only once."""
    flags = {
        "is_linked": values.has_attributes(**infobox.LINKED_PAGE_FILTER),
        "is_film": infobox.IS_FILM,
        "has_takings": values.has_value(values.attribute(infobox.FIELDS["box_office"])),
    }
    parsed = infobox.parse_raw_fields(
        infobox.extract_raw_fields(with_columns(records, **flags))
    )
    pages = checkpoint(parsed.select("row_id", "imdb_id", "release_date", *flags))
    films = infobox.deduplicate_films(pages.filter("is_film"))
    pairs = match_sources(films, clean_metadata(raw_metadata))
    is_valid_metadata = f"{NOT_ADULT} AND {valid_types_condition(TYPES, REQUIRED)}"
    counts = [
        row_counts(
            pages,
            records="true",
            with_director_and_link="is_linked",
            film_records="is_film",
        ),
        row_counts(films, distinct_films="true", with_box_office="has_takings"),
        row_counts(
            raw_metadata,
            metadata_rows="true",
            non_adult=NOT_ADULT,
            typed_metadata=is_valid_metadata,
        ),
        row_counts(
            pairs,
            matched="true",
            movies=f"{date_conflict(**BAD_MATCH_RULE)} IS NOT TRUE",
        ),
    ]
    return reduce(DataFrame.unionByName, counts)


def audit_join_keys(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each IMDb ID's row count per source and its join ``outcome``, without running the join."""
    infobox_keys = infobox.filter_film_records(records).select(
        *aliased_columns(imdb_id=infobox.IMDB_ID, scraped="1L")
    )
    catalogue_keys = catalogue.select("imdb_id", *aliased_columns(scraped="0L"))
    grouped = infobox_keys.unionByName(catalogue_keys).groupBy("imdb_id")
    return with_columns(
        grouped.agg(
            *aliased_columns(
                infobox_rows="max(scraped)", metadata_rows="count_if(scraped = 0)"
            )
        ),
        pair_count="infobox_rows * metadata_rows",
        outcome="""CASE WHEN metadata_rows = 0 THEN 'infobox_only' WHEN infobox_rows = 0 THEN 'metadata_only'
            WHEN metadata_rows = 1 THEN 'matched' ELSE 'fan_out' END""",
    )


def orphan_ratings(
    films: DataFrame, catalogue: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return rated films missing from the movies table, with the ``row_count`` of orphaned ratings and the ``reason``."""
    has_page = "row_id_wiki IS NOT NULL"
    match_status = (
        match_sources(films, catalogue, how="left")
        .groupBy("id")
        .agg(
            *aliased_columns(
                matched=f"any({has_page})",
                kept=f"any({has_page} AND {date_conflict(**BAD_MATCH_RULE)} IS NOT TRUE)",
            )
        )
    )
    orphans = left_enrich(
        value_counts(ratings, "movie_id"), match_status, "movie_id", "id"
    ).filter("kept IS NOT TRUE")
    reason_expr = "CASE WHEN matched IS NULL THEN 'no_metadata' WHEN matched THEN 'date_conflict' ELSE 'no_infobox' END"
    return orphans.select("movie_id", "row_count", *aliased_columns(reason=reason_expr))


def rematch_by_title(
    records: DataFrame, catalogue: DataFrame, max_distance: int = MAX_TITLE_DISTANCE
) -> DataFrame:
    """Fuzzy match film pages with a missing or unknown IMDb ID to the catalogue by title, blocking on release year."""

    def prepare_titles(df: DataFrame, suffix: str, *extra_columns: str) -> DataFrame:
        columns = {
            f"row_id{suffix}": "row_id",
            f"title{suffix}": "nullif(lower(trim(title)), '')",
        }
        return checkpoint(
            df.select(
                *aliased_columns(**columns, year="year(release_date)"), *extra_columns
            )
        )

    pages = infobox.extract_raw_fields(
        filter_by_keys(records, **{**infobox.FILM_PAGE_FILTER, "all_of": ()})
    )
    known_ids = filter_not_null(catalogue, "imdb_id").select("imdb_id").distinct()
    unmatched = infobox.parse_raw_fields(
        skew_aware_join(pages, known_ids, ["imdb_id"], "left_anti")
    )
    left, right = run_concurrently(
        records.sparkSession,
        lambda: prepare_titles(unmatched, "_wiki"),
        lambda: prepare_titles(catalogue, "_kaggle", "id"),
    )
    candidates = edit_distance_join(
        left, right, ["year"], "title_wiki", "title_kaggle", max_distance
    )
    return candidates.selectExpr(
        "row_id_wiki", "row_id_kaggle", "id", "distance AS title_distance"
    )


def build_identity_clusters(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Cluster rows from both sources that are transitively linked by a shared IMDb ID, URL or catalogue ID.

    Each row has at most one IMDb ID and one alias (its URL or catalogue ID). Rows with the same IMDb ID
    already share a cluster, so only an alias shared by different IMDb IDs creates an edge. Connected
    components therefore iterates only over these conflicting links, a small fraction of the rows.
    """
    url_alias_expr = f"'url ' || nullif({infobox.URL}, '')"
    pages = infobox.filter_film_records(records).select(
        *aliased_columns(
            source="'infobox'",
            row_id="row_id",
            title_id=infobox.IMDB_ID,
            alias=url_alias_expr,
        )
    )
    title_id_expr = "if(startswith(imdb_id, 'tt'), imdb_id, NULL)"
    catalogue_rows = catalogue.select(
        *aliased_columns(
            source="'metadata'",
            row_id="row_id",
            title_id=title_id_expr,
            alias="'id ' || id",
        )
    )
    members = checkpoint(pages.unionByName(catalogue_rows))

    canonical_ids = members.groupBy("alias").agg(*aliased_columns(hub="min(title_id)"))
    node_expr = "coalesce(title_id, hub, alias, source || ' ' || row_id)"
    member_nodes = checkpoint(
        with_columns(
            left_enrich(members, canonical_ids, "alias", "alias"), node=node_expr
        )
    )
    components = connected_components(
        member_nodes.filter("title_id != hub"), "title_id", "hub"
    )
    labelled = left_enrich(member_nodes, components, "node", "node").selectExpr(
        "source", "row_id", "nvl(root, node) AS label"
    )

    clusters = labelled.groupBy("label").agg(
        *aliased_columns(head="min(struct(source, row_id))", cluster_size="count(*)")
    )
    return skew_aware_join(labelled, clusters, ["label"]).selectExpr(
        "source",
        "row_id",
        "head.source AS cluster_source",
        "head.row_id AS cluster_row_id",
        "cluster_size",
    )
