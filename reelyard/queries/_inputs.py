"""Intermediate DataFrames shared by several jobs. All are lazy, so a job computes only what it reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelyard.plans import infobox, movies, popularity
from reelyard.plans.catalogue import clean_metadata
from reelyard.sources.tables import Tables


class Inputs(Tables):
    """Access to a directory's source tables and the intermediate stages of the movies pipeline."""

    def films(self) -> DataFrame:
        """Return one typed row per scraped film."""
        return infobox.parse_films(self.records())

    def catalogue(self) -> DataFrame:
        """Return the cleaned catalogue."""
        return clean_metadata(self.metadata())

    def pairs(self) -> DataFrame:
        """Join scraped films to catalogue rows on IMDb ID."""
        return movies.match_sources(self.films(), self.catalogue())

    def movies_table(
        self, rules: infobox.MoneyRules = infobox.MoneyRules()
    ) -> DataFrame:
        """Build the movies table. Unlike the other stages, this first validates the scraped data's completeness."""
        return movies.build_movies(
            infobox.clean_films(self.records(), rules), self.catalogue()
        )

    def distinct_movies(self) -> DataFrame:
        """Return movies deduplicated by ``kaggle_id``."""
        return movies.distinct_movies(self.pairs())

    def rated_films(self) -> DataFrame:
        """Return the deduplicated movies with their rating statistics."""
        return popularity.with_popularity(self.distinct_movies(), self.ratings())
