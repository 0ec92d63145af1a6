"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

import csv
import io
import json

from reelyard.plans.ratings import RATING_SCALE
from reelyard.sources.csv_text import NULL_TOKENS
from reelyard.sources.tables import METADATA_COLUMNS
from tests.support import read_table_rows


def read_catalogue_records(data_dir):
    """Yield ``(exported_at, file_id, record_no, fields)`` per catalogue record, skipping those with too many fields."""
    num_columns = len(METADATA_COLUMNS)
    for file_id, _, exported_at, text in read_table_rows(data_dir, "metadata_files"):
        records = [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ]
        for record_no, fields in enumerate(records[1:], start=1):
            if len(fields) <= num_columns:
                padded = fields + [""] * (num_columns - len(fields))
                yield exported_at, file_id, record_no, tuple(
                    None if field in NULL_TOKENS else field for field in padded
                )


def read_scraped_json(data_dir):
    """Yield each record of the valid scrape files as JSON text, in source order."""
    for _, _, _, text in sorted(read_table_rows(data_dir, "infobox_files")):
        try:
            records = json.loads(text)
        except ValueError:
            continue
        if isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        ):
            yield from map(json.dumps, records)


def standing_ratings(rows):
    """Return the latest valid ``(epoch_seconds, rating)`` for each ``(user_id, movie_id)``."""
    latest = {}
    for user_id, movie_id, rating, timestamp in rows:
        if None not in (user_id, movie_id, timestamp) and rating in RATING_SCALE:
            latest[user_id, movie_id] = max(
                latest.get((user_id, movie_id), (timestamp, rating)),
                (timestamp, rating),
            )
    return latest


def edit_distance(a, b):
    """Return the Levenshtein distance between two strings, measured in code points."""
    previous_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
        previous_row = row
    return previous_row[-1]
