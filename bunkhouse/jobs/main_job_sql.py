"""DuckDB reference queries for the output files of the main job."""

from bunkhouse.jobs.common_sql import FILE_TABLES, reports, xml_round_trip

LOAD_AND_REPORT_JSON = f"""
    WITH {FILE_TABLES}
    SELECT report, id, name, value FROM {reports("loaded_room", "loaded_student")}"""

LOAD_AND_REPORT_XML = f"""
    WITH {FILE_TABLES}
    SELECT report, id, {xml_round_trip("name")} AS name, text AS value FROM {reports("loaded_room", "loaded_student")}"""
