"""Array and regex column expressions shared by the JVM-only operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at every use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def running_sums(values: Column) -> Column:
    """Return inclusive prefix sums, using a Hillis-Steele scan to stay efficient on long arrays."""
    steps = sequence(lit(0), log2(size(values) + 1).cast("int"))

    def apply_scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(steps, values, apply_scan_step)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from each leftmost, non-overlapping regex match."""
    return regexp_extract_all(text, lit(pattern), group)


def match_ends(text: Column, pattern: str) -> Column:
    """Return the exclusive end offset, in code points, of each non-overlapping regex match."""
    deltas = zip_with(
        split(text, pattern),
        matches(text, pattern),
        lambda gap, match: length(gap) + length(match),
    )
    return let(F.filter(deltas, lambda delta: delta.isNotNull()), running_sums)
