"""Fuzz tests comparing file and field parsing with plain Python. All inputs are synthetic."""

import json
import random
import re
from collections import Counter
from datetime import datetime
from itertools import islice

from bunkhouse.operators.checks import check
from bunkhouse.plans.file_audits import key_usage
from bunkhouse.schema import ROOM, STUDENT
from bunkhouse.sources.json_files import scan_files
from tests.comparing import rows_of, sorted_rows
from tests.sessions import read_in_splits
from tests.snapshots import (
    HIGHEST_ID,
    LOWEST_ID,
    make_feed_row,
    make_file_rows,
    create_table_df,
    make_student_record,
)

NUM_FUZZ_CASES = 20_000
BODIES = [
    '[{"id": 10, "name": "a\\"b\\u00e9"}, {"name": null, "id": "7"}]',
    '[{"id":[1,true],"x":{"id":-2,"y":["\\n",{}]},"name":"é"},{}]',
    '[\n  {"x": "\\\\", "name": false, "name": {"a": "b"}, "z": 1.5e3}\n]',
]
JSON_MUTATION_TOKENS = [
    *"[]{},:\"'\\ \t\n\x00\x0c\ufeff\u00a00-+/x",
    "null",
    "NaN",
    "Infinity",
    "/**/",
    "],[",
    "},{",
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def damaged(seed_texts, tokens):
    rng = random.Random(0)
    for _ in range(NUM_FUZZ_CASES):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice([*tokens, ""]) + text[pos + rng.randint(0, 1) :]
            )
        yield text


def parse_json_objects(body):
    try:
        parsed = json.loads(
            body,
            parse_constant=int,
            parse_int=lambda token: -0.0 if token == "-0" else int(token),
        )
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)
        else None
    )


def to_text(value):
    is_text = value is None or isinstance(value, str)
    return (
        value
        if is_text
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False).replace(
            "-0.0", "-0"
        )
    )


def parse_integer(text):
    return (
        int(text)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text)
        and LOWEST_ID <= int(text) <= HIGHEST_ID
        else None
    )


def parse_timestamp(text):
    has_valid_format = re.fullmatch(
        r" *\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?)? *", text, re.ASCII
    )
    try:
        return datetime.fromisoformat(text.strip()) if has_valid_format else None
    except ValueError:
        return None


def test_fuzzed_json_files_match_python_parser(spark):
    files = make_file_rows(*damaged(BODIES, JSON_MUTATION_TOKENS))
    readable_files = {
        file_id: objects
        for file_id, _, body in files
        if (objects := parse_json_objects(body)) is not None
    }
    assert 0.05 < len(readable_files) / NUM_FUZZ_CASES < 0.95

    files_df = create_table_df(spark, "room_files", files)
    assert sorted_rows(
        scan_files(files_df, ROOM).where("readable").drop("readable")
    ) == [
        (file_id, record_no, to_text(record.get("id")), to_text(record.get("name")))
        for file_id, objects in readable_files.items()
        for record_no, record in enumerate(objects, start=1)
    ]
    members = (
        member
        for objects in readable_files.values()
        for record in objects
        for member in record.items()
    )
    expected_usage = Counter(
        (key, JSON_TYPES.get(type(value), "number")) for key, value in members
    )
    actual_usage = rows_of(
        key_usage(files_df, ROOM), "json_key", "json_type", "records"
    )
    assert {
        (key, json_type): count for key, json_type, count in actual_usage
    } == expected_usage


def test_fuzzed_json_files_match_python_parser_with_small_splits(strained, tmp_path):
    strained.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    expected = []
    for index, body in enumerate(islice(damaged(BODIES, JSON_MUTATION_TOKENS), 600)):
        path = tmp_path / f"{index:03d}.json"
        path.write_text(body)
        records = [
            (True, to_text(record.get("id")))
            for record in parse_json_objects(body) or []
        ]
        expected += [(f"file:{path}", *record) for record in records or [(False, None)]]
    scanned_df = scan_files(read_in_splits(strained, tmp_path, 40), ROOM)
    assert (
        rows_of(scanned_df.orderBy("file_id", "record_no"), "file_id", "readable", "id")
        == expected
    )


def test_fuzzed_ids_and_birthdays_match_python_parsers(strained):
    tokens = "0123456789 +-.:TZ\t\n٧"
    raw_ids = damaged(["7", str(HIGHEST_ID), str(LOWEST_ID)], tokens)
    birthdays = damaged(
        ["2000-02-29", "0001-01-01 23:59:59", "1582-10-10T02:30:00.123456"], tokens
    )
    cases = list(zip(raw_ids, birthdays))
    feed_rows = [
        make_feed_row(0, make_student_record(raw_id, 1, birthday=birthday))
        for raw_id, birthday in cases
    ]
    typed_df = check(create_table_df(strained, "student_feed", feed_rows), STUDENT)
    assert rows_of(typed_df, "id", "birthday") == [
        (parse_integer(raw_id), parse_timestamp(birthday)) for raw_id, birthday in cases
    ]
