"""Tests that validate exported files with Python's standard JSON and XML parsers."""

import json
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException

from bunkhouse.functions.rendering import to_json_rows, to_xml_rows
from bunkhouse.storage import files
from bunkhouse.storage.documents import (
    XML_DECLARATION,
    export,
    export_combined_xml,
    export_numbered,
)
from tests.comparing import list_data_files, rows_of
from tests.snapshots import EDGE_CASE_NAMES, create_table_df
from tests.stops import inject_failure

ROOMS = list(enumerate(EDGE_CASE_NAMES * 2))
ALL_TYPES_SQL = """
    SELECT 7L AS id, 24.50BD AS age, string(NULL) AS nothing, '' AS empty, true AS flag,
           TIMESTAMP_NTZ'2003-02-25' AS midnight, TIMESTAMP_NTZ'2003-02-25 10:00:00.5' AS moment"""


def strip_invalid_xml_chars(text):
    return "".join(char for char in text if char in "\t\n\r" or " " <= char != "￿")


def test_json_export_limits_records_per_file_and_preserves_order(strained, tmp_path):
    export(
        create_table_df(strained, "room", ROOMS[::-1]).orderBy("id"),
        str(tmp_path),
        "rooms",
        "json",
    )
    documents = [
        json.loads(path.read_bytes()) for path in list_data_files(tmp_path / "rooms")
    ]
    assert max(map(len, documents)) == 7 and min(map(len, documents)) > 0
    assert [
        tuple(record.values()) for document in documents for record in document
    ] == ROOMS


def test_xml_export_writes_well_formed_files_and_preserves_order(strained, tmp_path):
    export(
        create_table_df(strained, "room", ROOMS[::-1]).orderBy("id"),
        str(tmp_path),
        "rooms",
        "xml",
    )
    paths = list_data_files(tmp_path / "rooms")
    assert len(paths) > 1 and all(
        path.read_bytes().startswith(XML_DECLARATION.encode()) for path in paths
    )
    roots = [ElementTree.parse(path).getroot() for path in paths]
    rows = [
        (root.tag, row.tag, int(row.findtext("id")), row.findtext("name"))
        for root in roots
        for row in root
    ]
    assert rows == [
        ("data", "row", room_id, strip_invalid_xml_chars(name))
        for room_id, name in ROOMS
    ]


def test_json_serialization_matches_python_encoder(spark):
    expected = [
        json.dumps(
            {"id": room_id, "name": name}, ensure_ascii=False, separators=(",", ":")
        )
        for room_id, name in ROOMS
    ]
    assert [
        text for (text,) in rows_of(to_json_rows(create_table_df(spark, "room", ROOMS)))
    ] == expected


def test_serializes_each_type_to_json(spark):
    assert to_json_rows(spark.sql(ALL_TYPES_SQL)).first().json == (
        '{"id":7,"age":24.5,"nothing":null,"empty":"","flag":true,'
        '"midnight":"2003-02-25T00:00:00.000000","moment":"2003-02-25T10:00:00.500000"}'
    )


def test_serializes_each_type_to_xml(spark):
    assert to_xml_rows(spark.sql(ALL_TYPES_SQL), "Row").first().xml == (
        "<Row><id>7</id><age>24.50</age><nothing>None</nothing><empty /><flag>True</flag>"
        "<midnight>2003-02-25 00:00:00</midnight><moment>2003-02-25 10:00:00.500000</moment></Row>"
    )


def test_xml_sanitizes_column_names_and_json_rejects_duplicates(spark):
    df = spark.sql("SELECT count(1), 2 AS `2nd`, 3 AS `a.b`, 4 AS `a.b`")
    expected = "<row><count_1_>1</count_1_><_2nd>2</_2nd><a.b>3</a.b><a.b>4</a.b></row>"
    assert to_xml_rows(df, "row").first().xml == expected
    with pytest.raises(ValueError, match="two columns of one name: a.b"):
        to_json_rows(df)


def test_empty_result_exports_one_empty_document(spark, tmp_path):
    for output_format in ("json", "xml"):
        export(
            spark.range(9).where("id < 0"), str(tmp_path), output_format, output_format
        )
    json_path, xml_path = list_data_files(tmp_path)
    root = ElementTree.parse(xml_path).getroot()
    assert json.loads(json_path.read_bytes()) == [] and (root.tag, len(root)) == (
        "data",
        0,
    )


def test_export_avoids_per_file_renames_and_skips_empty_first_partition(
    strained, tmp_path
):
    with inject_failure(files, "move", call=2):
        export(
            strained.range(90, numPartitions=3).where("id >= 30"),
            str(tmp_path),
            "ids",
            "json",
        )
    paths = list_data_files(tmp_path)
    assert len(paths) == 10 and {path.suffix for path in paths} == {".json"}
    assert [
        record["id"] for path in paths for record in json.loads(path.read_bytes())
    ] == list(range(30, 90))


def test_combined_xml_part_files_concatenate_into_one_document(strained, tmp_path):
    result_dfs = [
        strained.range(3).orderBy("id", ascending=False),
        strained.range(0),
        strained.sql("SELECT 'a&b' AS t"),
    ]
    export_combined_xml(result_dfs, str(tmp_path), "all")
    assert "".join(path.read_text() for path in list_data_files(tmp_path / "all")) == (
        "<Results><Query_1><Row><id>2</id></Row><Row><id>1</id></Row><Row><id>0</id></Row></Query_1>"
        "<Query_2></Query_2><Query_3><Row><t>a&amp;b</t></Row></Query_3></Results>"
    )


def test_numbered_export_replaces_all_outputs_or_none(spark, tmp_path):
    def read_outputs():
        return {
            path.parent.name: json.loads(path.read_bytes())
            for path in list_data_files(tmp_path)
        }

    export_numbered([spark.range(1), spark.range(1)], str(tmp_path), "json")
    with pytest.raises(PySparkException, match="broken"):
        export_numbered(
            [spark.range(5, 6), spark.range(1).selectExpr("raise_error('broken')")],
            str(tmp_path),
            "json",
        )
    assert read_outputs() == {"output_1": [{"id": 0}], "output_2": [{"id": 0}]}
    export_numbered([spark.range(5, 6)], str(tmp_path), "json")
    assert read_outputs() == {"output_1": [{"id": 5}]}
