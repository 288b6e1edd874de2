"""Small snapshots for tests. All names, records and malformed files are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_FILE_FIELDS = [("file_id", _ID), ("received_at", _TIME), ("body", _TEXT)]
_ENVELOPE_FIELDS = [("seq", _ID), ("received_at", _TIME), ("sent_at", _TIME)]
SCHEMAS = {
    "room": pa.schema([("id", _ID), ("name", _TEXT)]),
    "student": pa.schema(
        [
            ("id", _ID),
            ("birthday", _TIME),
            ("name", _TEXT),
            ("room", _ID),
            ("sex", _TEXT),
        ]
    ),
    "room_files": pa.schema(_FILE_FIELDS),
    "student_files": pa.schema(_FILE_FIELDS),
    "room_feed": pa.schema([*_ENVELOPE_FIELDS, ("id", _TEXT), ("name", _TEXT)]),
    "student_feed": pa.schema(
        [
            *_ENVELOPE_FIELDS,
            *((name, _TEXT) for name in ("id", "birthday", "name", "room", "sex")),
        ]
    ),
}

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
START_TIME = datetime(2024, 2, 25)

# Example dataset whose expected reports are calculated by hand. Room 3 is empty.
EXAMPLE_ROOMS = [
    (1, "Room #1"),
    (2, "Room #2"),
    (3, "Room #3"),
    (4, "Café <4> & co"),
    (5, "Room #5"),
]
EXAMPLE_STUDENTS = [
    (1, datetime(2000, 1, 31), "Month End", 1, "F"),
    (2, datetime(2000, 2, 29), "Leap Day", 1, "M"),
    (3, datetime(2001, 3, 10), "Birthday Today", 2, "M"),
    (4, datetime(2001, 3, 10, 0, 0, 1), "One Second Short", 2, "M"),
    (5, datetime(2001, 2, 20), "Short February", 4, "F"),
    (6, datetime(2025, 6, 15), "Not Born Yet", 5, "F"),
    (7, datetime(2004, 3, 11), "Birthday Tomorrow", 5, "f"),
]

EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        "None",
        "null",
        " padded ",
        "tab\tand\nbreak",
        "carriage\rreturn",
        "a & <b> ]]> </Row></row>",
    ),
    *(
        'say "hi" \\ /',
        "bell\x07 unit\x1f \x0b",
        "\\u001F",
        '"id":5',
        "\x01",
        "é",
        "🏠" * 255,
        "x" * 255,
        "￿",
    ),
    *(
        "Ana Lind",
        "ANA  LIND ",
        "Anna Lind",
        "Anja Lind",
        "Anja Lin",
        "Annja Linds",
        "Жана Лин",
        "жанна лин",
        "a",
        "b",
    ),
    *("🌱 Moss", "🏠 Moss", "Bo Moss", "Bob Moss", "Ob Moss"),
]
_SEXES = ["F"] * 6 + ["M"] * 6 + ["f", " ", "Ж", "1", "/", "%", "\t", "🌱", "<"]
_BIRTHDAYS = [
    *(
        datetime(2000, 1, 31),
        datetime(2000, 2, 29),
        datetime(2001, 3, 10),
        datetime(2001, 3, 10, 0, 0, 1),
    ),
    *(
        datetime(2003, 1, 1),
        datetime(2003, 12, 31, 23, 59, 59, 999999),
        datetime(2004, 1, 1),
        datetime(2004, 3, 11),
    ),
    *(
        datetime(2024, 3, 10),
        datetime(2024, 3, 10, 2, 30),
        datetime(2025, 6, 15, 0, 0, 0, 500000),
    ),
    *(
        datetime(1900, 1, 1),
        datetime(1582, 10, 10),
        datetime(1, 1, 1),
        datetime(9999, 12, 31),
    ),
    datetime(2003, 4, 6, 2, 30),
]
BAD_INTEGERS = [
    *(None, "", " ", "7.0", "1e3", "x", "\t7", "7\n", "+", "- 7", "٧"),
    *(str(HIGHEST_ID + 1), str(LOWEST_ID - 1)),
]
BAD_BIRTHDAYS = [
    *(
        None,
        "",
        "2001",
        "2001-2-3",
        "2001-02-30",
        "0000-01-01",
        "03/02/2001",
        "2001-02-03T24:00:00",
        "2001-02-03\n",
    ),
    *(
        "2001-02-03T10:00",
        "2001-02-03T10:00:60",
        "2001-02-03T10:00:00Z",
        "2001-02-03T10:00:00.1234567",
        "epoch",
    ),
]
MALFORMED_BODIES = [
    *(
        None,
        None,
        "",
        "",
        " ",
        "null",
        "7",
        '{"id": 1}',
        '[{"id": 1},]',
        '[{"id": 1}, null]',
        '[{"id": 1}, 2]',
    ),
    *(
        '[{"id": 1}',
        '[{"id": 1}] x',
        '[{"id": 1}],[]',
        '[{"id": 1}]]',
        "[{'id': 1}]",
        '[{"id": NaN}]',
        "[[]]",
    ),
    *(
        '[{"id": 01}]',
        '[{"name": "\\q"}]',
        '[{"name": "raw\ttab"}]',
        "<html>Timed out</html>",
        '[{"id": 1,}]',
    ),
    *('[{"id": [1, tue], "name": "a"}]', '[]],"parts":[[],[{"id": 1}]'),
]
_EDGE_CASE_BODIES = [
    "[]",
    " \r\n[ ]\t",
    "[{}]",
    '[{"ID": 900, "Name": "miscased", "": 1, "extra": {"id": 901, "name": "nested"}, "tags": [1, {"a": null}]}]',
    '[{"id": "x", "id": 902, "name": 7.5, "room": [7, 8], "sex": true, "birthday": false, "b": "\\"", "b": -1}]',
    '[{"\\u0069d": 903, "name": "\\ud83c\\udfe0 \\u00e9", "room": 1, "sex": 1, "birthday": "2001-02-03"}]',
]


def create_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``table_name``."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows),
        from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True),
    )


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_snapshot(snapshot_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write a snapshot and return its path. Omitted tables are written with no rows."""
    for table_name in SCHEMAS:
        write_table(
            snapshot_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(snapshot_dir)


def make_student_record(
    student_id: object, room_id: object, **overrides: object
) -> dict[str, object]:
    """Build a raw student record with valid defaults and optional field overrides."""
    record = {
        "id": student_id,
        "birthday": "2001-02-03",
        "name": f"Student {student_id}",
        "room": room_id,
        "sex": "F",
    }
    return record | overrides


def make_file_rows(*contents: Sequence[dict] | str | None) -> list[tuple]:
    """Build input file rows from record lists or raw bodies, with file IDs starting at 1."""
    bodies = [
        json.dumps(content) if isinstance(content, list) else content
        for content in contents
    ]
    return [
        (file_id, START_TIME + timedelta(hours=file_id), body)
        for file_id, body in enumerate(bodies, start=1)
    ]


def make_feed_row(
    seq: int, record: dict, hours: float = 0, sent_hours: float | None = None
) -> tuple:
    """Build a feed row received ``hours`` after ``START_TIME`` and, optionally, sent ``sent_hours`` after it."""
    sent_at = None if sent_hours is None else START_TIME + timedelta(hours=sent_hours)
    string_values = (None if value is None else str(value) for value in record.values())
    return (seq, START_TIME + timedelta(hours=hours), sent_at, *string_values)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables of mostly edge-case rows, heavily skewed toward one room, one ID and one file."""
    rng = random.Random(seed)
    stored_room_ids = [LOWEST_ID, -1, 0, *range(1, 25), HIGHEST_ID]
    all_room_ids = [*stored_room_ids, *range(25, 45)]
    stored_student_ids = [LOWEST_ID, *range(-2, 120), HIGHEST_ID]

    def sample_skewed(hot_key: int, values: Sequence[int]) -> int:
        return hot_key if rng.random() < 1 / 3 else rng.choice(values)

    def maybe_corrupt(value: str, invalid_values: Sequence[str | None]) -> str | None:
        return rng.choice(invalid_values) if rng.random() < 0.035 else value

    def make_raw_integer(value: int) -> str | None:
        return maybe_corrupt(
            rng.choice(
                [f"{value}", f"{value}", f" {value} ", f"{value:+}", f"{value:025}"]
            ),
            BAD_INTEGERS,
        )

    def make_raw_name() -> str | None:
        return maybe_corrupt(
            rng.choice([*EDGE_CASE_NAMES, "y" * 250 + " " * 20]),
            [None, "z" * 256, "z" * 255 + "\t"],
        )

    def make_raw_room() -> dict:
        return {
            "id": make_raw_integer(sample_skewed(30, all_room_ids[:-6])),
            "name": make_raw_name(),
        }

    def make_raw_student() -> dict:
        birthday = rng.choice(_BIRTHDAYS)
        birthday_str = rng.choice(
            [
                birthday.isoformat(),
                f" {birthday} ",
                f"{birthday.date()}",
                birthday.isoformat("T", "milliseconds"),
            ]
        )
        return {
            "id": make_raw_integer(
                sample_skewed(rng.choice([4, 130]), [LOWEST_ID, *range(100, 190)])
            ),
            "birthday": maybe_corrupt(birthday_str, BAD_BIRTHDAYS),
            "name": make_raw_name(),
            "room": make_raw_integer(sample_skewed(1, all_room_ids)),
            "sex": maybe_corrupt(
                rng.choice([*_SEXES, "", "F  "]), [None, "female", " F"]
            ),
        }

    def generate_feed_rows(make_record, size: int) -> list[tuple]:
        rows = []
        for seq in range(-3, 3 * size, 3):
            hours = rng.randrange(0, 15 * 24, 12) + rng.choice([0, 0, 2.5])
            sent_hours = [None, hours, hours - 24, hours - 24.5, 48, hours + 5]
            rows.append(
                make_feed_row(seq, make_record(), hours, rng.choice(sent_hours))
            )
        rows += rng.choices(rows, k=size // 10)
        return rng.sample(rows, len(rows))

    def generate_file_rows(make_record, count: int) -> list[tuple]:
        contents = [
            [make_record() for _ in range(rng.choice([1, 2, 3, 6, 25]))]
            for _ in range(count)
        ]
        largest_file = [make_record() for _ in range(20 * count)]
        contents += [
            largest_file,
            *rng.choices(contents, k=4),
            *MALFORMED_BODIES,
            *_EDGE_CASE_BODIES,
        ]
        return make_file_rows(*rng.sample(contents, len(contents)))

    def make_stored_student(student_id: int) -> tuple:
        room_id = sample_skewed(1, [*stored_room_ids[:-8], HIGHEST_ID, 30, 99])
        sex = rng.choice(_SEXES) if room_id % 2 else "F"
        return (
            student_id,
            rng.choice(_BIRTHDAYS[: rng.choice([2, None])]),
            rng.choice(EDGE_CASE_NAMES),
            room_id,
            sex,
        )

    return {
        "room": list(zip(stored_room_ids, EDGE_CASE_NAMES)),
        "student": [
            make_stored_student(student_id) for student_id in stored_student_ids
        ],
        "room_files": generate_file_rows(make_raw_room, 12),
        "student_files": generate_file_rows(make_raw_student, 60),
        "room_feed": generate_feed_rows(make_raw_room, 70),
        "student_feed": generate_feed_rows(make_raw_student, 400),
    }


def _to_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )
