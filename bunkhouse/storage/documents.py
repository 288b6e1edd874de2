"""Write query results as JSON and XML documents in parallel.

Each result is written to a folder with at least one file per partition. Reading the files in name order
preserves the row order, so no result has to be coalesced to a single partition. Tasks write the files
under their final names, and the folder is published with a single rename.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    when,
)

from bunkhouse.concurrency import run_concurrently
from bunkhouse.functions.rendering import to_json_rows, to_xml_rows
from bunkhouse.storage import files

Writer = Callable[[DataFrame, str], None]

# Session config: maximum rows per document, since a reader has to parse each document in full.
ROWS_PER_DOCUMENT_CONF = "spark.bunkhouse.rowsPerDocument"
_DEFAULT_ROWS_PER_DOCUMENT = 100_000

XML_DECLARATION = '<?xml version="1.0" encoding="utf-8"?>'
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def write_json_arrays(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new folder as one JSON array per file, with one object per line."""
    _write_documents(
        to_json_rows(rows), folder, "json", opening=["["], separator=",", closing="]"
    )


def write_xml_documents(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new folder as one ``<data>`` document of ``<row>`` elements per file."""
    # Escape line breaks to keep each row on one line and to stop XML parsers from normalizing CR to LF.
    escaped_xml = replace(
        replace("xml", lit("\r"), lit("&#13;")), lit("\n"), lit("&#10;")
    )
    elements = to_xml_rows(rows, "row").select(escaped_xml)
    _write_documents(
        elements,
        folder,
        "xml",
        opening=[XML_DECLARATION, "<data>"],
        separator="",
        closing="</data>",
    )


def write_json_lines(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new folder as JSON Lines files."""
    _write_lines(to_json_rows(rows), folder, "jsonl")


def write_combined_xml(results: Sequence[DataFrame], folder: str) -> None:
    """Write part files to a new folder. Concatenated in name order, they form one ``<Results>`` document.

    Result N becomes the ``Query_N`` element and is written to the ``part-N`` subfolder.
    """
    spark = results[0].sparkSession

    def write_query(index: int, rows: DataFrame) -> None:
        query_dir = f"{folder}/part-{index:04d}"
        # The text writer requires a line separator. Using each row's final ">" avoids adding whitespace.
        trimmed_df = to_xml_rows(rows, "Row").select(left("xml", length("xml") - 1))
        writer = trimmed_df.write.option(
            "mapreduce.output.basename", f"part-{index:04d}-1"
        )
        writer.text(query_dir, compression="none", lineSep=">")
        files.write_text(
            spark, f"{query_dir}/part-{index:04d}-0.xml", f"<Query_{index}>"
        )
        files.write_text(
            spark, f"{query_dir}/part-{index:04d}-2.xml", f"</Query_{index}>"
        )

    run_concurrently(
        spark,
        (
            partial(write_query, index, rows)
            for index, rows in enumerate(results, start=1)
        ),
    )
    files.write_text(spark, f"{folder}/part-{0:04d}.xml", "<Results>")
    files.write_text(spark, f"{folder}/part-{len(results) + 1:04d}.xml", "</Results>")


WRITERS: Mapping[str, Writer] = {
    "json": write_json_arrays,
    "xml": write_xml_documents,
    "jsonl": write_json_lines,
}


def get_writer(output_format: str) -> Writer:
    """Return the writer for ``output_format``. Call this first to fail fast on an unknown format."""
    if output_format not in WRITERS:
        raise ValueError(
            f"Unknown output format {output_format!r}; choose from {', '.join(WRITERS)}."
        )
    return WRITERS[output_format]


def output_name(index: int) -> str:
    """Return the output folder name for a result's 1-based index in its batch."""
    return f"output_{index}"


def part_file_sort_key(file_name: str) -> Column:
    """Parse the partition and file index from ``part-00003-ID-c001.json`` to sort correctly past the zero padding."""
    indices = (
        regexp_extract(file_name, r"(\d+)-[-0-9a-f]{36}[-.]c(\d+)\.", group)
        for group in (1, 2)
    )
    return array(*(index.try_cast("long") for index in indices))


def stage_outputs(spark: SparkSession, out_dir: str) -> AbstractContextManager[str]:
    """Provide a staging folder whose numbered outputs replace all previous ones, even if there are now fewer."""
    return files.publishing(spark, out_dir, also_replacing=r"output_\d+")


def export(rows: DataFrame, out_dir: str, name: str, output_format: str) -> None:
    """Export one result to ``out_dir/name``, replacing any previous export once the write succeeds."""
    write = get_writer(output_format)
    with files.publishing(rows.sparkSession, out_dir) as staging:
        write(rows, f"{staging}/{name}")


def export_numbered(
    results: Sequence[DataFrame], out_dir: str, output_format: str
) -> None:
    """Export result N to ``out_dir/output_N``. Previous outputs are replaced only after all writes succeed."""
    write = get_writer(output_format)
    spark = results[0].sparkSession
    with stage_outputs(spark, out_dir) as staging:
        indexed = enumerate(results, start=1)
        run_concurrently(
            spark,
            (
                partial(write, rows, f"{staging}/{output_name(index)}")
                for index, rows in indexed
            ),
        )


def export_combined_xml(results: Sequence[DataFrame], out_dir: str, name: str) -> None:
    """Export all results as one XML document in ``out_dir/name``, replacing any previous export."""
    with files.publishing(results[0].sparkSession, out_dir) as staging:
        write_combined_xml(results, f"{staging}/{name}")


def _write_documents(
    text_df: DataFrame,
    folder: str,
    extension: str,
    opening: Sequence[str],
    separator: str,
    closing: str,
) -> None:
    """Write each partition as one or more documents. Empty input produces a single empty document.

    A task cannot identify its last row, so the closing line is emitted with each document's first row
    and moved to the end of the document by a sort within the partition.
    """
    max_rows = int(
        text_df.sparkSession.conf.get(
            ROWS_PER_DOCUMENT_CONF, str(_DEFAULT_ROWS_PER_DOCUMENT)
        )
    )

    def make_line(pos: Column, *parts: Column) -> Column:
        return struct(pos.alias("place"), concat(*parts).alias("line"))

    stride = len(opening) + 2
    pos, text = stride * col("row"), col("text")
    envelope = [
        *enumerate(opening, start=-len(opening)),
        (stride * (max_rows - 1) + 1, closing),
    ]
    first_row_lines = array(
        make_line(pos, text),
        *(make_line(pos + offset, lit(tag)) for offset, tag in envelope),
    )
    other_row_lines = array(make_line(pos, lit(separator), text))
    lines = when(
        col("row") % _IDS_PER_PARTITION % max_rows == 0, first_row_lines
    ).otherwise(other_row_lines)
    indexed_df = text_df.toDF("text").withColumn("row", monotonically_increasing_id())
    lines_df = (
        indexed_df.select(inline(lines)).sortWithinPartitions("place").select("line")
    )
    _write_lines(lines_df, folder, extension, lines_per_file=max_rows + len(envelope))
    if not files.drop_empty_first_part(text_df.sparkSession, folder):
        files.write_text(
            text_df.sparkSession,
            f"{folder}/part-00000.{extension}",
            "\n".join([*opening, closing, ""]),
        )


def _write_lines(
    lines_df: DataFrame, folder: str, extension: str, lines_per_file: int = 0
) -> None:
    """Write lines with the CSV writer, the only one that can set a file extension. No line triggers quoting."""
    verbatim_options = {
        "escapeQuotes": False,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = lines_df.write.options(
        extension=extension, maxRecordsPerFile=lines_per_file, **verbatim_options
    )
    writer.csv(
        folder,
        sep="\x01",
        quote="\x02",
        escape="\x03",
        lineSep="\n",
        compression="none",
    )
