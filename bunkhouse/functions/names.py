"""Column functions for personal names. The given name is assumed to come first."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring_index, trim, when


def normalized_name(name: Column) -> Column:
    """Lowercase and trim the name and collapse repeated spaces. Accents and tabs are preserved."""
    return lower(
        trim(when(name.contains("  "), regexp_replace(name, " +", " ")).otherwise(name))
    )


def given_name(name: Column) -> Column:
    """Return the text before the first space, or the whole name if it has no spaces."""
    return substring_index(name, " ", 1)
