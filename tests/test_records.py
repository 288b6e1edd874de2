"""Test parsing and validation of incoming records. All malformed input is synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from bunkhouse.operators.checks import check, violations
from bunkhouse.schema import ROOM, STUDENT
from bunkhouse.sources.json_files import (
    LINE_ORDER,
    read_files,
    scan_files,
    scan_json_lines,
)
from bunkhouse.sources.json_pieces import BYTES_PER_RECORD_CONF
from tests.comparing import rows_of, sorted_rows
from tests.sessions import read_in_splits
from tests.snapshots import (
    BAD_BIRTHDAYS,
    BAD_INTEGERS,
    HIGHEST_ID,
    MALFORMED_BODIES,
    make_feed_row,
    make_file_rows,
    create_table_df,
    make_student_record,
)

VALID_VALUES = {
    "id": {
        "007": 7,
        " 7 ": 7,
        "+7": 7,
        "-0": 0,
        "0" * 40 + "7": 7,
        str(HIGHEST_ID): HIGHEST_ID,
    },
    "birthday": {
        " 2000-02-29 ": datetime(2000, 2, 29),
        "1996-05-13T00:00:00.000000": datetime(1996, 5, 13),
        "2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000),
    },
    "name": {
        "": "",
        " a ": " a ",
        "🏠" * 255: "🏠" * 255,
        "a" * 254 + "   ": "a" * 254 + " ",
    },
    "sex": {"": " ", "f": "f", "F  ": "F", "🌱": "🌱"},
}
INVALID_VALUES = {
    "id": ("type", BAD_INTEGERS),
    "birthday": ("type", BAD_BIRTHDAYS),
    "name": ("length", [None, "a" * 256, " " * 255 + "a", "a" * 255 + "\n"]),
    "sex": ("length", [None, "female", " F", "F\t"]),
}


def validate_field_values(spark, field, raw_values):
    rows = [
        make_feed_row(seq, make_student_record(1, 1) | {field: raw})
        for seq, raw in enumerate(raw_values)
    ]
    return check(create_table_df(spark, "student_feed", rows), STUDENT)


@pytest.mark.parametrize("field", VALID_VALUES)
def test_parses_valid_values_in_unusual_formats(strained, field):
    validated_df = validate_field_values(strained, field, VALID_VALUES[field])
    expected = [(True, raw, parsed) for raw, parsed in VALID_VALUES[field].items()]
    assert rows_of(validated_df, "valid", f"raw.{field}", field) == expected


@pytest.mark.parametrize("field", INVALID_VALUES)
def test_violations_report_field_and_rule(spark, field):
    rule, raw_values = INVALID_VALUES[field]
    validated_df = validate_field_values(spark, field, raw_values).select(
        "valid", field, violations(STUDENT)
    )
    assert rows_of(validated_df) == [
        (False, None, [(field, "null" if raw is None else rule)]) for raw in raw_values
    ]


def test_file_is_unreadable_unless_single_array_of_objects(spark):
    parsed_df = scan_files(
        create_table_df(spark, "room_files", make_file_rows(*MALFORMED_BODIES)), ROOM
    )
    assert rows_of(parsed_df, "readable", "record_no") == [(False, None)] * len(
        MALFORMED_BODIES
    )


def test_keeps_only_schema_fields_and_reads_non_strings_as_json_text(spark):
    body = """ [{"name": "a\\tb", "id": 7}, {"ID": 1, "extra": {"id": 2, "name": "nested"}},
                {"id": 1, "id": 7.5, "name": null}, {"id": [7, 8], "name": true}] """
    parsed_df = scan_files(
        create_table_df(spark, "room_files", make_file_rows(body)), ROOM
    )
    expected = [
        (1, "7", "a\tb"),
        (2, None, None),
        (3, "7.5", None),
        (4, "[7,8]", "true"),
    ]
    assert rows_of(parsed_df, "record_no", "id", "name") == expected


def test_scan_reports_every_data_file_in_directory(spark, tmp_path):
    contents = {
        "a b.json": b'[{"id": 1}]',
        "empty.json": b"",
        "latin.json": b'[{"name": "caf\xe9"}]',
        "_SUCCESS": b"",
    }
    contents |= {
        "marked.json": b"\xef\xbb\xbf[{}]",
        "void 100%+.json": b"",
        "with brace.json": b"[{}]}",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        (f"file:{tmp_path}/{name}", name == "a b.json")
        for name in contents
        if name.endswith(".json")
    ]
    for path in (tmp_path, tmp_path / "*.json"):
        assert (
            sorted_rows(
                scan_files(read_files(spark, str(path)), ROOM), "file_id", "readable"
            )
            == expected
        )


def test_preserves_numeric_literals_and_parses_large_or_deeply_nested_values(spark):
    numbers = [
        "12345678.5",
        "0.0001",
        "12345678901234567890.5",
        "1e400",
        "-0",
        "7" * 5000,
        '[1.50,{"a":1E+2}]',
    ]
    values = [
        *numbers,
        "[" * 30_000 + '{"a":"]"}' + "]" * 30_000,
        '{"%s":1}' % ("k" * 60_000),
    ]
    expected_by_json = {
        **dict(zip(values, values)),
        f'"{"s" * 21_000_000}"': "s" * 21_000_000,
        '"\\ud83c"': "?",
    }
    bodies = [
        f'[{{"id": 1}}, {{"{"k" * 60_000}": 2, "id": {value}}}, {{"id": 3}}]'
        for value in expected_by_json
    ]
    malformed_nested_body = bodies[len(numbers)].replace('"]"', "tue")
    parsed_df = scan_files(
        create_table_df(
            spark, "room_files", make_file_rows(*bodies, malformed_nested_body)
        ),
        ROOM,
    )
    expected = [
        (True, text)
        for value in expected_by_json.values()
        for text in ("1", value, "3")
    ]
    assert rows_of(parsed_df, "readable", "id") == [*expected, (False, None)]


@pytest.mark.parametrize("split_bytes", [7, 700])
def test_handles_split_boundaries_inside_strings_and_nested_values(
    strained, tmp_path, split_bytes
):
    names = [
        "Attic",
        '},{"id": 0}',
        "\\",
        '\\"}é}🏠',
        [{"id": 1}, {"a": {"b": "}"}}],
        "}" * 150,
    ]
    records = [{"name": names[i % len(names)], "id": i} for i in range(30)]
    body = json.dumps(records, ensure_ascii=False)
    for i, text in enumerate(
        [body, body[:-1] + ",]", body[:-40], body.replace("12}, ", "12} ")]
    ):
        (tmp_path / f"{i}.json").write_text(text)
    splits_df = read_in_splits(strained, tmp_path, split_bytes)
    parsed_rows = rows_of(
        scan_files(splits_df, ROOM).orderBy("file_id", "record_no"),
        "readable",
        "record_no",
        "id",
        "name",
    )
    expected_names = [
        name if isinstance(name, str) else json.dumps(name, separators=(",", ":"))
        for name in names * 5
    ]
    assert (
        parsed_rows
        == [(True, n + 1, str(n), text) for n, text in enumerate(expected_names)]
        + [(False, None, None, None)] * 3
    )
    assert (
        max(len(chunk) for (chunk,) in rows_of(splits_df, "body")) < split_bytes + 200
    )


def test_oversized_record_makes_only_its_own_file_unreadable(strained, tmp_path):
    strained.conf.set(BYTES_PER_RECORD_CONF, 1000)
    for name, length in (("a.json", 900), ("b.json", 1100)):
        (tmp_path / name).write_text(
            json.dumps([{"id": 1}, {"id": 2, "name": "x" * length}])
        )
    parsed_df = scan_files(read_files(strained, str(tmp_path)), ROOM)
    assert sorted_rows(parsed_df, "readable", "id") == [
        (False, None),
        (True, "1"),
        (True, "2"),
    ]


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_files(spark, str(tmp_path / "absent.json"))


def test_json_lines_preserve_order_across_files_and_splits(strained, tmp_path):
    strained.conf.set("spark.sql.files.maxPartitionBytes", "500")
    for name, ids in {
        "a": range(20),
        "b": range(20, 200),
        "c": range(200, 230),
    }.items():
        (tmp_path / name).write_text(
            "".join(json.dumps({"id": room_id}) + "\n" for room_id in ids)
        )
    lines = scan_json_lines(strained, str(tmp_path), ROOM)
    assert lines.select("file_id", "split_start").distinct().count() > 3
    assert rows_of(lines.orderBy(*LINE_ORDER), "id") == [
        (str(room_id),) for room_id in range(230)
    ]


def test_json_line_is_unreadable_unless_single_object(spark, tmp_path):
    (tmp_path / "a").write_text(
        '{"id": 1}\n\n{"id": 2\n[{"id": 3}]\n{"id": 4},{"id": 5}\nnull\n{"id": 6}\r\n'
    )
    lines = scan_json_lines(spark, str(tmp_path), ROOM)
    assert rows_of(lines, "readable", "id") == [
        (True, "1"),
        *[(False, None)] * 4,
        (True, "6"),
    ]
