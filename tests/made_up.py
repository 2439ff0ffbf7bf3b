"""Synthetic trip data for the tests. All values, including the corrupted ones, are fictitious."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripflow.schemas import DROPOFF, PICKUP

UTC_TIMESTAMP = pa.timestamp("us", "UTC")


def _trip_fields(timestamp_type: pa.DataType, zip_type: pa.DataType) -> list[tuple]:
    return [
        (PICKUP, timestamp_type),
        (DROPOFF, timestamp_type),
        ("pickup_zip", zip_type),
        ("dropoff_zip", zip_type),
        ("trip_distance", pa.float64()),
        ("fare_amount", pa.float64()),
    ]


_TYPED_TRIP_FIELDS = _trip_fields(UTC_TIMESTAMP, pa.string())
SCHEMAS = {
    "taxi_trips": pa.schema(
        [
            ("trip_id", pa.int64()),
            *_TYPED_TRIP_FIELDS,
            ("cab_id", pa.int64()),
            ("received_at", UTC_TIMESTAMP),
        ]
    ),
    "taxi_trips_text": pa.schema(
        [*_trip_fields(pa.string(), pa.string()), ("remark", pa.string())]
    ),
    "taxi_trips_archive": pa.schema(_trip_fields(pa.timestamp("us"), pa.float64())),
    "trip_corrections": pa.schema(
        [
            ("change_id", pa.int64()),
            ("trip_id", pa.int64()),
            ("change_type", pa.string()),
            ("changed_at", UTC_TIMESTAMP),
        ]
        + _TYPED_TRIP_FIELDS
    ),
    "zip_areas": pa.schema(
        [(name, pa.string()) for name in ("zip", "area_name", "district", "area_type")]
        + [("x_miles", pa.float64()), ("y_miles", pa.float64())]
    ),
}
SCHEMAS["taxi_trips_leased"] = SCHEMAS["taxi_trips"]

SUNDAY = datetime(2024, 1, 7)
KNOWN_ZIPS = [f"{number:05}" for number in range(907, 927)]

_EDGE_CASE_ZIPS = [
    None,
    "",
    " ",
    "N/A",
    "907",
    "00907.0",
    " 00908 ",
    "00909.",
    "00910.5",
]
_EDGE_CASE_ZIPS += ["\t00911", "00912\n", "００９１３", "9" * 40]
_EDGE_CASE_NUMBERS = [None, 0.0, -0.0, -3.5, 1e-3, 5e4]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "10:15",
    "01/17/2024 10:15",
    "2024-02-30 10:00:00",
    "2024-01-17T25:61:00",
    "2024-01-17",
]


def make_trip(
    trip_id: int = 1,
    start: datetime | None = SUNDAY,
    seconds: float | None = 600,
    **columns: object,
) -> dict:
    """Build a raw `taxi_trips` row. Defaults to a valid ten-minute trip."""
    end = start + timedelta(seconds=seconds) if start and seconds is not None else None
    defaults = {
        "trip_id": trip_id,
        PICKUP: start,
        DROPOFF: end,
        "pickup_zip": KNOWN_ZIPS[0],
        "dropoff_zip": KNOWN_ZIPS[1],
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "cab_id": 1,
        "received_at": end or start or SUNDAY,
    }
    return defaults | columns


def make_correction(
    change_id: int, row: dict, changed_at: datetime, change_type: str | None = "upsert"
) -> dict:
    """Build a correction record that upserts or deletes the trip in `row`."""
    values = {"trip_id": row["trip_id"]} if change_type == "delete" else row
    return values | {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def areas() -> list[dict]:
    """Build 20 ZIP areas in three districts, one with a null district and one with a null centroid coordinate."""
    return [
        {
            "zip": zip_code,
            "area_name": f"Süd {index % 7}",
            "district": None if index == 5 else "ABC"[index % 3],
            "area_type": "residential",
            "x_miles": None if index == 6 else index % 5 * 1.5,
            "y_miles": index // 5 * 2.0,
        }
        for index, zip_code in enumerate(KNOWN_ZIPS)
    ]


def make_edge_case_trips(count: int = 2500, seed: int = 1) -> list[dict]:
    """Generate raw trips with ties, duplicates, skewed keys and timestamps near every time boundary the jobs use."""
    rng = random.Random(seed)
    days = [
        datetime(2024, month, day)
        for month, day in ((2, 12), (2, 19), (3, 10), (3, 11), (3, 25))
    ]

    def sample_or_default(probability: float, choices: list, default: object) -> object:
        return rng.choice(choices) if rng.random() < probability else default

    def sample_zip(hot_zip: str) -> object:
        return sample_or_default(
            0.1,
            _EDGE_CASE_ZIPS,
            sample_or_default(0.5, [hot_zip], rng.choice(KNOWN_ZIPS[:16])),
        )

    rows: list[dict] = []
    for index in range(count):
        day = sample_or_default(
            0.01, [datetime(2009, 1, 1), datetime(2031, 1, 1)], rng.choice(days)
        )
        start = day + timedelta(
            minutes=5 * rng.randrange(-150, 420),
            seconds=sample_or_default(0.3, [-1, -0.5, 0.25, 1], 0),
        )
        seconds = sample_or_default(
            0.1, [None, 0, -60, 0.5, 1, 86_400, 7e8], 300 * rng.randint(1, 8)
        )
        row = make_trip(
            sample_or_default(0.1, [7], index * 12_345),
            sample_or_default(0.01, [None], start),
            seconds,
            pickup_zip=sample_zip(KNOWN_ZIPS[0]),
            dropoff_zip=sample_zip(KNOWN_ZIPS[1]),
            trip_distance=sample_or_default(
                0.05, _EDGE_CASE_NUMBERS, rng.randint(1, 200) / 8
            ),
            fare_amount=sample_or_default(
                0.05, _EDGE_CASE_NUMBERS, rng.randint(10, 60) / 2
            ),
            cab_id=sample_or_default(0.3, [None, 1, 1, 1], rng.randrange(2, 60)),
            received_at=start
            + timedelta(seconds=rng.choice([0, 600, 3900, 4200, 87_000, 1_500_000])),
        )
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(
                row
                | sample_or_default(
                    0.6, [{"fare_amount": 9.0}, {"pickup_zip": None}, {"cab_id": 2}], {}
                )
            )
    # Limit NaN and infinity to one weekday each so they do not propagate into every sum.
    rows += [make_trip(-1, days[0] + timedelta(days=3), fare_amount=math.nan)] * 2
    rows += [
        make_trip(-2, days[0] + timedelta(days=4), trip_distance=math.inf),
        make_trip(-3, fare_amount=-math.inf),
    ]
    rows += [
        make_trip(-4, days[1], pickup_zip=KNOWN_ZIPS[17], dropoff_zip=KNOWN_ZIPS[18])
    ] * 150
    rng.shuffle(rows)
    return rows


def make_edge_case_corrections(trips: list[dict], seed: int = 2) -> list[dict]:
    """Generate duplicate, tied and out-of-order corrections, about a third of them for a single trip."""
    rng = random.Random(seed)
    hot_key_trip = next(row for row in trips if row["trip_id"] == 7)
    delays = [-3601, -3600, 0, 0, 3600, 7 * 86_400, 7 * 86_400 + 0.5]
    rows = []
    for change_id in rng.sample(range(10_000), 400):
        original = hot_key_trip if rng.random() < 0.33 else rng.choice(trips[:250])
        trip_id = original["trip_id"] if rng.random() < 0.9 else 10**12 + change_id % 20
        changed_at = original["received_at"] + timedelta(seconds=rng.choice(delays))
        change_type = rng.choice(
            ["upsert", "upsert", "upsert", "delete", "review", "UPSERT", None]
        )
        correction = make_correction(
            change_id, rng.choice(trips) | {"trip_id": trip_id}, changed_at, change_type
        )
        rows += [correction] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the input tables. The text and archive sources duplicate `taxi_trips` rows in their own formats."""
    rng = random.Random(3)
    trips = make_edge_case_trips()

    def format_timestamp(timestamp: datetime | None) -> str | None:
        if timestamp is None or rng.random() < 0.05:
            return rng.choice(_EDGE_CASE_TIMESTAMPS)
        with_offset = (
            timestamp + timedelta(hours=5, minutes=30)
        ).isoformat() + "+05:30"
        return rng.choice(
            [
                timestamp.isoformat(),
                f" {timestamp} ",
                timestamp.isoformat() + "Z",
                with_offset,
            ]
        )

    def sample_numeric_zip() -> float | None:
        return rng.choice(
            [907.0, 908.0, 909.0, None, 0.0, -1.0, 993.5, 9_999_999.0, 1e7, math.nan]
        )

    archived_trips = trips[:300] + make_edge_case_trips(300, seed=4)
    return {
        "taxi_trips": trips,
        "taxi_trips_text": [
            row | {name: format_timestamp(row[name]) for name in (PICKUP, DROPOFF)}
            for row in trips[:600] * 2
        ],
        "taxi_trips_archive": [
            row
            | {"pickup_zip": sample_numeric_zip(), "dropoff_zip": sample_numeric_zip()}
            for row in archived_trips
        ],
        "trip_corrections": make_edge_case_corrections(trips),
        "zip_areas": areas(),
    }
