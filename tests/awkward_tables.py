"""Small input tables that are dense with edge cases. All names, counts and malformed strings are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import schema
from tallyhouse.schema import STRING, LONG, build_schema
from tests.builders import make_arrow_table

ALIASES = [
    ("US", "United States"),
    ("Upper", "Middle"),
    ("Middle", "Lower"),
    ("Tai*", "Tai"),
    ("a,b", "Tai"),
]
COUNTRIES = [
    "US",
    "United States",
    "France",
    "Upper",
    "Middle",
    "Tai*",
    "a,b",
    " fr ANCE",
    "Ａ",
    "\U0001f600",
    "",
]
PROVINCES = [
    "Unspecified",
    "",
    " ",
    "NA",
    '"',
    'say "hi", x',
    "back\\",
    "#1",
    "é",
    "é",
    "long " * 60,
]
MULTILINE_STRINGS = ["two\nlines", "cr\r\nlf\r"]
POSITIONS = [
    *((10 + step * 0.12, 20.0) for step in range(6)),
    *((None, None), (0.0, 0.0), (None, 3.0), (-0.5, 0.0)),
    *((5.0, 179.95), (5.0, -180.0), (90.0, 10.0), (89.95, -170.0)),
]

NUMBER_TEXTS = [
    *(
        "3.0",
        " 12 ",
        "+7",
        "-0",
        "007",
        "12.5",
        "-4",
        "90",
        "90.0001",
        "-180.5",
        "9" * 15,
    ),
    *(
        "",
        " ",
        "NA",
        " NA",
        "nan",
        "1e3",
        "1,234",
        ".5",
        "5.",
        "\t5",
        "٥",
        "Infinity",
        "9" * 19,
        "0x1",
        "1d",
    ),
]
DATE_TEXTS = [
    *("2024-02-29", " 2024-03-01 ", "2024-03-01 23:59:59", "1500-01-01"),
    *(
        "2023-02-29",
        "2024-3-1",
        "2024-03-01 24:00:00",
        "2024-03-01T00:00:00",
        "2024-03-01\n",
        "0000-01-01",
        "",
    ),
]
BOOLEAN_TEXTS = ["TRUE", " fAlSe ", "yes", "1", "t", "", "true\n"]
MALFORMED_FILES = ["", "\n", "busy", "a,b,c,d,1/1/21"]
HEADER_LABELS = [
    ["1/1/21", "1/2/21", "1/3/21"],
    ["01/01/21", "1/2/21", "1/3/21", "1/4/21"],
    ["12/31/68", "1/1/69", "2/29/00"],
    ["1/1/21", "01/01/21"],
    ["1/1/21", "2/30/21", " 1/3/21", "1/4/2021", "", "Notes"],
    [],
]


def write(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to a Parquet file in `data_dir` and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_snapshot_files(rng: Random) -> list[tuple]:
    files = []
    for feed_id in range(40):
        is_well_formed = feed_id % 2 == 0
        labels = rng.choice(HEADER_LABELS[:3])
        locations = [
            [rng.choice(PROVINCES), rng.choice(COUNTRIES), "1.5", "NA"]
            for _ in range(3)
        ]
        for dataset in rng.choices(["confirmed", "deaths", "Deaths"], [5, 5, 1], k=6):
            labels = labels if is_well_formed else rng.choice(HEADER_LABELS)
            rows = [[*schema.SOURCE_HEADER, *labels]]
            for location in (
                locations + locations[:1]
                if is_well_formed
                else rng.choices(locations, k=rng.randrange(4))
            ):
                row = [
                    *location,
                    *(
                        str(rng.randrange(5) + 9 * (dataset == "confirmed"))
                        for _ in labels
                    ),
                ]
                if not is_well_formed:
                    row[rng.randrange(2, len(row))] = rng.choice(NUMBER_TEXTS)
                    row = rng.choice(
                        [row, row, row[: rng.randrange(1, len(row))], [*row, "surplus"]]
                    )
                rows.append(row)
            text = (
                _render_csv(rng, rows)
                if rng.random() < 0.93
                else rng.choice(MALFORMED_FILES)
            )
            files.append((feed_id, dataset, datetime(2026, 1, rng.randint(1, 4)), text))
    rng.shuffle(files)
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _render_csv(rng: Random, rows: list[list[str]]) -> str:
    def format_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or '"' in text or rng.random() < 0.05
            else text
        )

    line_sep = rng.choice(["\n", "\r\n", "\n\r\n"])
    body = line_sep.join(",".join(map(format_field, row)) for row in rows)
    return rng.choice(["", line_sep]) + body + rng.choice(["", line_sep])


def _generate_candidate_rows(rng: Random) -> pa.Table:
    valid_row = ["p", "c", "1.5", "-180", "10", "2024-01-01", "10", "-1", "true", "0.5"]
    edge_cases_by_column = {"obs_date": DATE_TEXTS, "is_data_correction": BOOLEAN_TEXTS}
    rows = []
    for index, name in enumerate(schema.CLEAN_TABLE_SCHEMA.names):
        for text in [None, *edge_cases_by_column.get(name, NUMBER_TEXTS)]:
            candidate_row = [*valid_row[:index], text, *valid_row[index + 1 :]]
            rows += [
                (len(rows) + 10, rng.randrange(40), *candidate_row),
                (1, 1, *candidate_row),
            ]
    implausible_row = [*valid_row[:6], "11", *valid_row[7:]]
    large_count_row = [*valid_row[:4], "9" * 18, *valid_row[5:]]
    for batch_id, size in ((2, 100), (3, 101)):
        rows += [(batch_id, 100 + batch_id, *valid_row)] * (size - 1) + [
            (batch_id, 100 + batch_id, *implausible_row)
        ]
    rows += [(4, 104, *large_count_row)] * 12 + [
        (4, 105, *[None] * 10),
        (4, 106, *["?"] * 10),
    ]
    rng.shuffle(rows)
    string_fields = dict.fromkeys([*schema.CLEAN_TABLE_SCHEMA.names, "remarks"], STRING)
    rows_with_ids = [
        (index - 5, *row, rng.choice([None, " note "]))
        for index, row in enumerate(rows)
    ]
    return make_arrow_table(
        rows_with_ids,
        build_schema(row_id=LONG, batch_id=LONG, target_id=LONG, **string_fields),
    )


def _generate_raw_rows(rng: Random, series_keys: list[tuple]) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    rows = [
        (
            "silent",
            "Nowhere",
            None,
            None,
            None,
            date(2024, 2, 1),
            None,
            None,
            False,
            None,
        )
    ]
    for series_key in series_keys:
        confirmed = rng.choice([0, 60, 2**40])
        deaths = 0
        base_position = rng.choice(POSITIONS)
        stale_days = range(start := rng.randrange(80), start + 12)
        for offset in range(rng.choice([0, 0, 30]), rng.choice([31, 80, 90, 90, 90])):
            new_cases = (
                0
                if offset in stale_days
                else rng.choices([offset, 0, 900, -min(confirmed, 700)], [30, 3, 1, 1])[
                    0
                ]
            )
            new_deaths = rng.randrange(3)
            confirmed = confirmed + new_cases
            deaths = deaths + new_deaths
            day = date(2023, 12, 20) + timedelta(offset)
            for _ in range(
                0 if 40 <= offset < 49 else rng.choices([0, 1, 3], [1, 8, 1])[0]
            ):
                position = (
                    base_position if rng.random() < 0.9 else rng.choice(POSITIONS)
                )
                values = (
                    maybe_null(confirmed),
                    day,
                    maybe_null(deaths),
                    maybe_null(new_cases),
                    new_cases < 0,
                    maybe_null(new_deaths),
                )
                rows.append((*series_key, *position, *values))
    rng.shuffle(rows)
    return rows


def _generate_reports(rng: Random, series_keys: list[tuple]) -> list[tuple]:
    """Generate reports around the start of North American DST, with a third of them skewed to one hot key."""
    rows = []
    for index in range(600):
        is_hot_key = index % 3 == 0
        series_key = series_keys[0] if is_hot_key else rng.choice(series_keys)
        day = date(2024, 3, 8) + timedelta(
            0 if is_hot_key else rng.choice([-90, -40, -1, 0, 1, 2, 15])
        )
        timestamp = datetime(2024, 3, 9, 20) + timedelta(
            minutes=20 * rng.randrange(90 if is_hot_key else 24),
            microseconds=rng.choice([0, 0, 1]),
        )
        dataset = rng.choices(["confirmed", "deaths", "recovered"], [5, 5, 1])[0]
        count = rng.choice(
            [None, 0, 7, 7, 7, -3] if is_hot_key else [None, 0, 1, 8000, -1, 2**41]
        )
        rows.append((index - 9, timestamp, dataset, *series_key, day, count))
    return rows + rng.choices(rows, k=80)
