"""Builders for test input folders. All users, titles and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_RATING_FIELDS = {
    "user_id": "int64",
    "movie_id": "int64",
    "rating": "double",
    "rated_ts": "int64",
}
SCHEMAS = {
    "ratings": pa.schema(_RATING_FIELDS),
    "probe_ratings": pa.schema(_RATING_FIELDS),
    "movies": pa.schema({"movie_id": "int64", "title": "string", "genres": "string"}),
    "rating_feed": pa.schema(
        {
            "event_id": "int64",
            **_RATING_FIELDS,
            "received_at": pa.timestamp("us", "UTC"),
        }
    ),
    "rating_lines": pa.schema({"line_no": "int64", "raw_line": "string"}),
    "lineitem": pa.schema(
        {"l_orderkey": "int64", "l_partkey": "int64", "l_quantity": "double"}
    ),
    "orders": pa.schema(
        {"o_orderkey": "int64", "o_custkey": "int64", "o_orderpriority": "string"}
    ),
    "part": pa.schema({"p_partkey": "int64", "p_brand": "string"}),
}

NEW_YEAR_2025 = 1_735_689_600
SECONDS_PER_DAY = 86_400

TITLES = [
    "Alpha (1995)",
    "Beta (Le Beta) (2001)",
    "1984 (1956)",
    "Gamma (1999) ",
    "Delta (1999)  ",
    "Part (2)",
    "Show (2007-)",
    "Early (2030)",
    "Wide （2004）",
    "Emoji 🎞 (88)🎞🎞",
    "Closed )(12)",
    "No Year",
    "",
    None,
]
GENRES = ["A|B", "B|A", "A", "a", "A||B|A", " C|C", "É|😀", "￮", "|", "", None]
LINES = [
    "1::2::3.5::100",
    " 007 :: 2 :: 4.50 :: 100 ",
    "1::2::3.25::100",
    "1::2::-1::",
    "1::2::4.::100",
    "1::2::４::100",
    "1::2::4::100 ",
    "1::2::4::-5",
    "1:::2::4::100",
    "\t1::2::4::100",
    f"{'9' * 19}::2::4::100",
    "1::2::4",
    "1::2::4::100::",
    "1,2,4,100",
    "   ",
    "\t",
    "",
    None,
]


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write tuples to a single Parquet file using the schema for ``table_name``."""
    schema = SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_input_folder(folder: Path, **tables) -> str:
    """Write an input folder and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, updates, extreme IDs, invalid ratings and boundary dates."""
    rng = random.Random(7)
    user_ids = [*range(-3, 30), 2**63 - 1, -(2**63), 2**40]
    movie_ids = [*range(-2, 70), 2**63 - 1, 2**40]
    rating_values = [step / 2 for step in range(1, 11)] * 3 + [
        -1.0,
        0.0,
        3.25,
        10.0,
        None,
        None,
    ]

    def random_timestamp():
        boundary_ts = (
            NEW_YEAR_2025 - rng.choice([0, 31, 366, 731, 1096]) * SECONDS_PER_DAY
        )
        return rng.choice(
            [
                None,
                0,
                *[boundary_ts + rng.randint(-2, 1)] * 5,
                boundary_ts + rng.randrange(SECONDS_PER_DAY),
            ]
        )

    def generate_ratings(n, user_ids, movie_ids):
        rows = [
            (
                rng.choice(user_ids),
                rng.choice(movie_ids),
                rng.choice(rating_values),
                random_timestamp(),
            )
            for _ in range(n)
        ]
        return rows + rng.choices(rows, k=n // 10)

    ratings = (
        generate_ratings(600, user_ids + [5] * 15, movie_ids + [9] * 30)
        + [(6, 11, 4.0, SECONDS_PER_DAY)] * 150
    )
    ratings += [
        (100, 200, 3.0, SECONDS_PER_DAY),
        (101, 200, None, SECONDS_PER_DAY),
        (102, 201, None, None),
    ]
    probe_ratings = (
        generate_ratings(
            200, [*user_ids, 101, 900, 901], [*movie_ids, 201, 80, 81, 902]
        )
        + ratings[::25]
    )

    def generate_event(event_id):
        rated_ts = (
            NEW_YEAR_2025
            + 900 * rng.randint(-6, 6)
            + rng.choice([0, 0, 1, SECONDS_PER_DAY, -900 * SECONDS_PER_DAY])
        )
        delay = timedelta(
            seconds=rng.choice([-60, 5, SECONDS_PER_DAY]),
            microseconds=rng.randint(0, 1),
        )
        values = [
            rng.choice([5, 6, 7, 900]),
            rng.choice([9, 11, 80, 902]),
            rng.choice(rating_values),
        ]
        values = [
            None if rng.random() < 0.04 else value for value in (*values, rated_ts)
        ]
        return event_id, *values, datetime.fromtimestamp(rated_ts, UTC) + delay

    events = [generate_event(event_id) for event_id in range(-5, 145)]
    catalogue_ids = [movie_id for movie_id in movie_ids if movie_id % 17] + [80, 81, 82]
    quantities = [*rating_values, float("nan"), float("inf"), -float("inf")]
    line_items = [
        (rng.randrange(160), rng.choice([*movie_ids, None]), rng.choice(quantities))
        for _ in range(700)
    ]
    return {
        "ratings": ratings,
        "probe_ratings": probe_ratings,
        "movies": [
            (movie_id, TITLES[i % len(TITLES)], GENRES[i % len(GENRES)])
            for i, movie_id in enumerate(catalogue_ids)
        ],
        "rating_feed": events + rng.choices(events, k=30),
        "rating_lines": list(enumerate(LINES)),
        "lineitem": line_items + line_items[:70],
        "orders": [
            (order_key, rng.choice([*user_ids, None]), rng.choice(GENRES[5:]))
            for order_key in range(150)
        ],
        "part": [(part_key, rng.choice(GENRES)) for part_key in catalogue_ids],
    }
