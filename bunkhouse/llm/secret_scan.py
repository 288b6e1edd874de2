"""Finds credentials and tells them from examples by who holds them, using only built-in functions.

A key from a tutorial is pasted into the repositories of many owners, while a leaked key stays with
one. So the hash of every candidate is counted over the whole corpus, by distinct repositories and
owners. Only hashes and offsets take part in that count; documents without a candidate are never
shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline_outer,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from bunkhouse.llm.expressions import let, match_ends, matches
from bunkhouse.llm.rows import quoted_col, pack, unpack
from bunkhouse.operators.skew import lookup_join
from bunkhouse.storage.scratch import materialize

REDACTION = "[SECRET]"


@dataclass(frozen=True)
class _Detector:
    """The candidate is ``group``, which must end where the match ends and have at least ``shortest`` characters.

    Every text with a candidate also matches the ``clue``, which is much quicker to search for.
    """

    kind: str
    pattern: str
    clue: str
    group: int = 0
    shortest: int = 1

    def finds_any(self, text: Column) -> Column:
        """True for at least the texts that hold a candidate."""
        return text.rlike(self.clue) & text.rlike(self.pattern)


# Matches of these are always reported, whatever their verdict.
_BASE_DETECTORS = (
    _Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        clue=r"""[:=] *["']?[\w+/.=-]{12}""",
        group=1,
        shortest=12,
    ),
    _Detector("access", r"AKIA[A-Z0-9]{14,}", clue="AKIA"),
    _Detector("hex", r"[0-9a-f]{16,}", clue=r"[0-9a-f]{16}"),
)
# These match too much to be trusted alone, so only their live candidates are reported.
_BROAD_DETECTORS = (
    _Detector(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*?\d)(?=[\w+/-]*?[A-Z])[\w+/-]++={0,2}",
        clue=r"\d(?:[\w+/-]{12}|(?<=[\w+/-]{13}))",
    ),
    _Detector(
        "url_password", r"://[^\s:/@]{1,64}:([^\s:/@]{8,128})(?=@)", clue="://", group=1
    ),
)
_DETECTORS = (*_BASE_DETECTORS, *_BROAD_DETECTORS)
BASE_KINDS = tuple(detector.kind for detector in _BASE_DETECTORS)

# Plain numbers, and words that mark a value as a stand-in.
_PLACEHOLDER_PATTERN = (
    r"^[\d.-]+$|(?i:example|sample|dummy|placeholder|changeme|your[_-]|xxxx)"
)
_MIN_DISTINCT_CHARS = 8


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str,
    repository: str,
    text: str = "text",
    example_owners: int = 5,
    example_repositories: int = 10,
) -> DataFrame:
    """Add ``secrets``, the findings in each text, ordered by ``start`` and then by kind.

    A finding has a ``kind``, the value's ``start`` and exclusive ``end`` in code points, a ``match_start``
    that takes in what announces the value, such as ``token = "``, the ``sha256`` of the value, the
    numbers of ``repositories`` and ``owners`` that hold the value, and a ``verdict``:

    - ``example`` if at least ``example_owners`` owners and ``example_repositories`` repositories hold it,
    - else ``placeholder`` if it is a plain number, names itself a stand-in or has few different characters,
    - else ``live``.

    A repository is known by its owner and name. All null owners count as one, and so do the null
    repositories of an owner, so missing data cannot make an example of a live key. Nor can repeated
    rows. A null or empty text has no findings.
    """
    packed = pack(
        docs, text, owner=quoted_col(owner), repository=quoted_col(repository)
    )
    return unpack(
        _scan(packed, example_owners, example_repositories),
        text,
        secrets=col("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    *,
    owner: str,
    repository: str,
    text: str = "text",
    length: str | None = None,
    **limits: int,
) -> DataFrame:
    """All documents with their own columns, and ``REDACTION`` in place of each live finding of ``scan_secrets``.

    ``length`` names a column that gets the new length of each changed text. A null text stays null.
    """
    packed = pack(
        docs, text, owner=quoted_col(owner), repository=quoted_col(repository)
    )
    scanned = scan_secrets(packed, owner="owner", repository="repository", **limits)
    live = scanned.withColumn(
        "live", F.filter("secrets", lambda finding: finding["verdict"] == "live")
    )
    changed = size("live") > 0
    redacted = when(changed, _redact_spans(col("text"), col("live"))).otherwise(
        col("text")
    )
    lengths = (
        {length: when(changed, F.length("text")).otherwise(col("row")[length])}
        if length
        else {}
    )
    return unpack(live.withColumn("text", redacted), text, **lengths)


def _scan(
    packed: DataFrame, example_owners: int, example_repositories: int
) -> DataFrame:
    suspicious = isnotnull("text") & reduce(
        or_, (detector.finds_any(col("text")) for detector in _DETECTORS)
    )
    suspects = materialize(
        packed.where(suspicious).withColumn("suspect", monotonically_increasing_id())
    )
    candidates = materialize(_extract_candidates(suspects))

    by_owner = (
        candidates.select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
    )
    ownership = by_owner.groupBy("sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )
    widespread = (col("owners") >= example_owners) & (
        col("repositories") >= example_repositories
    )
    verdict = (
        when(widespread, "example")
        .when(col("placeholder"), "placeholder")
        .otherwise("live")
    )
    finding = struct(
        "kind",
        "start",
        "end",
        "sha256",
        "repositories",
        "owners",
        "verdict",
        "match_start",
    )
    findings = (
        lookup_join(
            candidates, materialize(ownership), "sha256", spread_by=["suspect", "start"]
        )
        .withColumn("verdict", verdict)
        .where(col("kind").isin(*BASE_KINDS) | (col("verdict") == "live"))
        .groupBy("suspect")
        .agg(
            sort_array(collect_list(struct("start", "rank", finding.alias("found"))))[
                "found"
            ].alias("secrets")
        )
    )
    judged = suspects.join(findings, "suspect", "left").drop("suspect")
    everything = packed.where(~suspicious).unionByName(judged, allowMissingColumns=True)
    return everything.withColumn("secrets", coalesce("secrets", array()))


def _extract_candidates(suspects: DataFrame) -> DataFrame:
    found = concat(
        *(
            _detect(col("text"), detector, rank)
            for rank, detector in enumerate(_DETECTORS)
        )
    )
    monotonous = size(array_distinct(split("value", ""))) < _MIN_DISTINCT_CHARS
    derived = {
        "start": col("end") - F.length("value"),
        "match_start": col("end") - col("match_length"),
        "sha256": sha2("value", 256),
        "placeholder": col("value").rlike(_PLACEHOLDER_PATTERN) | monotonous,
    }
    # An outer expansion keeps the optimiser from repeating the search in a filter of its own.
    expanded = suspects.select(
        "suspect", "owner", "repository", inline_outer(found)
    ).dropna(subset="kind")
    return expanded.withColumns(derived).drop("value", "match_length")


def _detect(text: Column, detector: _Detector, rank: int) -> Column:
    def extent(match: Column, end: Column) -> Column:
        return struct(F.length(match).alias("match_length"), end.alias("end"))

    def candidate(value: Column, place: Column) -> Column:
        tags = lit(detector.kind).alias("kind"), lit(rank).alias("rank")
        return struct(
            *tags,
            value.alias("value"),
            *(place[name].alias(name) for name in ("match_length", "end")),
        )

    def located(values: Column) -> Column:
        places = zip_with(
            matches(text, detector.pattern), match_ends(text, detector.pattern), extent
        )
        candidates = zip_with(values, places, candidate)
        long_enough = F.filter(
            candidates, lambda found: F.length(found["value"]) >= detector.shortest
        )
        return when(size(values) > 0, long_enough).otherwise(array())

    return let(matches(text, detector.pattern, detector.group), located)


def _redact_spans(text: Column, spans: Column) -> Column:
    """With starts and ends each in order, text is kept wherever one span ends before the next one starts."""
    starts = array_prepend(sort_array(spans["end"]), 0)
    ends = array_append(spans["start"], F.length(text))
    kept = zip_with(
        starts,
        ends,
        lambda start, end: when(start <= end, substring(text, start + 1, end - start)),
    )
    return array_join(kept, REDACTION)
