"""Generate a small test dataset dominated by edge cases. All values, including corrupt text, are synthetic."""

import csv
import datetime as dt
import io
import json
import random

from reelyard.plans.infobox import ALTERNATE_TITLES, FIELDS, SYNONYMS
from reelyard.sources.tables import METADATA_COLUMNS

MONEY = [
    "$2.5 million",
    "$ 1.5 Billion",
    "US$4 millon",
    "$1,234,567",
    "$10–12 million",
    "$10 million—$12 million",
    "$5 million (re-release)",
    "$5 million (1998-99)",
    "$4[1]\u00a0 million",
    "$1.234",
    "$1,234 million",
    "$500",
    "$1,234,567 million",
    "$1.234.567",
    "£3 million",
    "$\u00a07\u2009MILLION",
    "$3. billion",
    "$1-2 million\n$3-$4,000",
    "$8\r-9 million",
    "$\u00a01,000,000\u00a0Billion",
    "$٣ million",
    "$12,345  million",
    "$9,999-",
    "$0 million",
    ["$3 million", "(US)", "$9 million"],
    ["$6", "million", 5],
]
DATES = [
    "July 14, 1996",
    "2006-07-14",
    "1996/07/14",
    "2007🎬07🎬14",
    "1996\n07\n14",
    "July\u00a02010",
    "14 July 1996",
    "July 4, 2012",
    "2005-01-01",
    "july 14, 1996",
    "TBA",
    "February 30, 1996",
    "February\u200929,\n2008",
    "0000",
    "1996-13-14",
    "1996-00-14",
    "0001",
    "9999-12-31",
    "1582-10-10",
    "May 0000",
    "20061071144",
    "May 39, 2001 or 2002",
    ["July 14, 2016", "(", "2016-07-14", ")"],
]
DURATIONS = [
    "102 minutes",
    "102 min",
    "1 hour 45 minutes",
    "1h\u00a045m",
    "2 hrs",
    "90–100 minutes",
    "1 hour, 30 minutes",
    "1.5 hours",
    "95 Minutes",
    "unknown",
    "88 minutes\n",
    "88 minutes\r\n",
    "88 minutes\n\n",
    " 90 minutes",
    "minutes",
    "0 min",
    ["102 minutes", "120 minutes"],
]
EDGE_CASE_VALUES = [
    None,
    "",
    [],
    [""],
    7,
    2.5,
    1e30,
    True,
    {"note": "x"},
    [None, "Ada", 3, ["Bo"], {"a": "b"}],
    "[1]",
    "null",
]
EDGE_CASE_FIELD_NAMES = [
    "",
    "budget",
    "Box Office",
    "Budget ",
    "row_id",
    "imdb_id",
    "alt_titles",
    "Cert. no.",
    "a`b",
    "it's",
    "${java:home}",
    "french",
]
INVALID_JSON_RECORDS = [
    "",
    "null",
    "[]",
    "7",
    "{}",
    '"text"',
    '{"Director": "x", "imdb_link": "tt1',
    "{'Director': 1, 'imdb_link': 1}",
    '[{"Director": "x", "imdb_link": "y"}]',
    '{"Director": "x", "imdb_link": "y"} and more',
]
INVALID_JSON_ARRAYS = [
    "",
    "{}",
    "[1]",
    "[{}, null]",
    '[{"a": 1}',
    '[{"a": 1}] [{"b": 2}]',
    '[{"a": 1}, [{}]]',
    '[{"a": 1}, "x"]',
]
PEOPLE = [
    "Ada",
    "Ada ",
    " Bo",
    "bo",
    "Cy",
    "Dé",
    "Eve, Fay",
    "Gus",
    "Hal\t",
    "Ivy",
    "(uncredited)",
    " ",
    "Jo",
    "Kit",
    "𝒵oe",
]
TITLES = [
    "Up",
    "Us",
    "It",
    "A",
    "The Heron",
    "the heron ",
    "The Herons",
    "Teh Heron",
    "The Baron",
    "Él 🎬",
    "El 🎬🎬",
    "",
    " ",
    "NA",
]
GENRES = [
    "[{'id': 1, 'name': 'Drama'}]",
    "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'War'}, {'id': 1, 'name': 'Drama'}]",
    "[{'id': 3, 'name': \"Kid's\"}, {'id': 4, 'name': 'drama'}]",
    "[]",
    None,
]
EDGE_CASE_LINKS = ["tt12", "TT0000001", "tt00000012", ["tt0000003"]]
EDGE_CASE_RATINGS = [None, float("nan"), float("inf"), 0.0, 4.25, -1.0, 6.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    -62_135_596_801,
    -62_135_596_800,
    253_402_300_799,
    253_402_300_800,
    2**63 - 1,
    -(2**63),
]
BUDGETS = ["0", " 0 ", "-5", "1000000", "10000000", "10000001", "3000000000"]
RELEASE_DATES = [
    None,
    "",
    "1950-01-01",
    "1955-01-01",
    " 1996-07-14 ",
    "1996-01-01",
    "2006-03-03",
    "2016-02-29",
    "0001-01-01",
]
BAD_INTEGERS = [
    None,
    "",
    "  ",
    "1.5",
    "1e3",
    "12a",
    "9223372036854775808",
    "١٢",
    "7\n",
    "\t7",
    "+",
    "0x1F",
]
BAD_DECIMALS = [
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "3,75",
    "1d",
    "1f",
    ".",
    "1e",
    "5 min",
]
BAD_DATES = [
    "2011-02-30",
    "0000-01-01",
    "2020-1-1",
    "2020",
    "soon",
    "2020-01-01 00:00",
    "12020-01-01",
]
RATING_LINES = [
    "",
    " ",
    ",,,",
    " 1 , +2 , 4.5 , -7 ",
    "1,2,.5,3",
    "1,2,5.,3",
    "1,2,4e0,3",
    "1,2,NaN,3",
    "1,2,1e999,3",
    "1,2,4.0",
    "1,2,4.0,3,",
    "1;2;4.0;3",
    "1.0,2,4.0,3",
    "9223372036854775808,2,4.0,3",
    '"1",2,4.0,3',
    "1,2,4.0,3\t",
    "1,2\r,4.0,3",
    "1 1,2,4.0,3",
    "userId,movieId,rating,timestamp",
    "1,2,four,3",
]
NUM_FILMS = 70


def generate_tables(seed):
    """Generate rows for every source table, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    json_records = [
        json.dumps(generator.record(), ensure_ascii=generator.chance(0.5))
        for _ in range(220)
    ] + INVALID_JSON_RECORDS
    scrapes = [
        [{}, *(generator.record(2 * NUM_FILMS) for _ in range(15))] for _ in range(6)
    ]
    json_arrays = [
        json.dumps(records, indent=generator.choice([None, 2])) for records in scrapes
    ]
    return {
        "infobox_records": generator.numbered([(text,) for text in json_records]),
        "movie_metadata": generator.numbered([generator.listing() for _ in range(240)]),
        "movie_ratings": [
            row
            for _ in range(2500)
            for row in [generator.rating()] * generator.choice([1, 1, 1, 1, 3])
        ],
        "language_names": [
            ("ar", "Arabic"),
            ("fr", "French"),
            ("fra", "French"),
            ("xx", "Unspoken"),
        ],
        "infobox_files": generator.files(
            [*json_arrays, json_arrays[0], "[]", " [ ]\n", *INVALID_JSON_ARRAYS]
        ),
        "metadata_files": generator.files(
            [generator.export(num_rows) for num_rows in (30, 0, 25, 40, 20, 35)]
        ),
        "rating_files": generator.files(
            [
                generator.rating_file(num_rows)
                for num_rows in (200, 0, 150, 100, 50, 120)
            ]
        ),
    }


class _MessyDataGenerator(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def mostly(self, default, alternatives, probability=0.1):
        return self.choice(alternatives) if self.chance(probability) else default

    def numbered(self, rows):
        return [
            (row_id, *row)
            for row_id, row in zip(
                self.sample(range(-50, 5 * len(rows)), len(rows)), rows
            )
        ]

    def files(self, contents):
        file_ids = self.sample(range(1, 4 * len(contents)), len(contents))
        return [
            (
                file_id,
                f"file-{self.randrange(len(contents))}.txt",
                dt.datetime(2025, 1, self.randint(1, 3)),
                text,
            )
            for file_id, text in zip(file_ids, contents)
        ]

    def record(self, films=NUM_FILMS):
        film_id = self.randrange(films)
        field_generators = {
            "url": lambda: f"https://pages.example/{self.mostly(film_id, range(films), 0.2)}",
            "imdb_link": lambda: self.mostly(
                f"/title/tt{film_id:07d}/", EDGE_CASE_LINKS
            ),
            "title": lambda: self.choice(TITLES),
            "Box office": lambda: self.choice(MONEY),
            "Budget": lambda: self.choice(MONEY),
            "Release date": lambda: self.choice(DATES),
            "Running time": lambda: self.choice(DURATIONS),
        }
        record = {}
        for canonical_name in FIELDS.values():
            generate_value = field_generators.get(
                canonical_name,
                lambda: self.mostly(
                    self.choice(PEOPLE), [self.choices(PEOPLE, k=3)], 0.3
                ),
            )
            for name in (canonical_name, *SYNONYMS.get(canonical_name, ())):
                if self.chance(0.88 if name == canonical_name else 0.2):
                    record[name] = self.mostly(generate_value(), EDGE_CASE_VALUES)
        for name in (*ALTERNATE_TITLES, *EDGE_CASE_FIELD_NAMES, "No. of episodes"):
            if self.chance(0.06):
                record[name] = self.mostly(self.choice(TITLES), EDGE_CASE_VALUES, 0.4)
        return dict(self.sample(sorted(record.items()), len(record)))

    def listing(self, films=NUM_FILMS + 10):
        film_id = self.randrange(films)
        row = {
            name: self.choice([None, "", 'a "b", \\c\r\nd', "é", "NA"])
            for name in METADATA_COLUMNS
        }
        for name in ("popularity", "revenue", "runtime", "vote_average"):
            number = self.choice(
                [
                    "0",
                    "0.0",
                    None,
                    " ",
                    ".5",
                    "5.",
                    "+1E3",
                    " 90.5 ",
                    "-3",
                    "2e9",
                    str(film_id * 1000),
                ]
            )
            row[name] = self.mostly(number, BAD_DECIMALS, 0.03)
        row.update(
            adult=self.mostly(
                "False",
                ["True", None, "false", "False ", "", " torn text", "\uffff", "𝒵"],
                0.15,
            ),
            video=self.mostly("False", ["True", None, "true"], 0.3),
            id=self.mostly(
                str(self.mostly(film_id, [*range(films), 2**40], 0.2)),
                [*BAD_INTEGERS, " +07 "],
            ),
            imdb_id=self.mostly(
                f"tt{film_id:07d}", [None, "0", "", " tt0000001", "tt"]
            ),
            budget=self.mostly(self.choice(BUDGETS), BAD_INTEGERS),
            vote_count=self.mostly(str(film_id), BAD_INTEGERS, 0.05),
            release_date=self.mostly(self.choice(RELEASE_DATES), BAD_DATES, 0.05),
            title=self.choice([*TITLES, None]),
            genres=self.choice(GENRES),
            tagline=None,
            original_language=self.mostly("en", [None, ""]),
            spoken_languages="[]",
        )
        return tuple(row[name] for name in METADATA_COLUMNS)

    def rating(self):
        release_ts = int(dt.datetime(2006, 3, 3, tzinfo=dt.timezone.utc).timestamp())
        rating_ts = (
            release_ts
            + 86_400 * self.choice([0, 29, 30, 90, 365, 4000])
            + self.choice([-1, 0, 1])
        )
        return (
            self.mostly(self.mostly(self.randrange(60), [0], 0.2), [None, 2**40, -1]),
            self.mostly(
                self.mostly(self.randrange(NUM_FILMS + 20), [1], 0.2), [None, 2**40, -1]
            ),
            self.mostly(self.choice([0.5, 2.0, 3.5, 4.0, 4.5, 5.0]), EDGE_CASE_RATINGS),
            self.mostly(rating_ts, EDGE_CASE_TIMESTAMPS),
        )

    def export(self, num_rows):
        line_ending = self.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(METADATA_COLUMNS)
        for _ in range(num_rows):
            row = self.listing(2 * NUM_FILMS)
            writer.writerow(
                self.mostly(
                    row,
                    [(), row[:9], (*row, ""), (*row, "x", "y"), (" ",), ("", "")],
                    0.2,
                )
            )
        return buffer.getvalue().removesuffix(self.choice(["", line_ending]))

    def rating_file(self, num_rows):
        data_lines = (
            ",".join("" if value is None else str(value) for value in self.rating())
            for _ in range(num_rows)
        )
        line_ending = self.choice(["\n", "\r\n"])
        lines = [
            "userId,movieId,rating,timestamp",
            *(self.mostly(line, RATING_LINES, 0.2) for line in data_lines),
        ]
        return line_ending.join(lines) + self.choice(["", line_ending])
