"""Read SQL files and split them into statements."""

import re

from pyspark.sql import SparkSession

from bunkhouse.storage import files

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)


def read_statements(spark: SparkSession, path: str) -> list[str]:
    """Read the statements from a SQL file on any file system that Spark supports."""
    return split_statements(files.read_text(spark, path))


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, skipping blank statements."""
    return [
        statement.strip()
        for statement in _STATEMENT.findall(script)
        if not is_blank_statement(statement)
    ]


def is_blank_statement(statement: str) -> bool:
    """Return whether a statement contains only whitespace and comments."""
    return not re.sub(_COMMENT, "", statement, flags=re.DOTALL).strip()
