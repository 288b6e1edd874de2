"""Replaces personal data by keyed pseudonyms of the same format, using only built-in functions.

Each value is validated, read as a number in its format's own number system, permuted by a Feistel
network and written back with fresh check digits. A pseudonym depends only on the value and the key,
so equal values stay linked across documents without a lookup table or a shuffle.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    format_string,
    get,
    left,
    length,
    lit,
    nvl,
    pmod,
    position,
    regexp_extract,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from bunkhouse.llm.expressions import let, matches, running_sums, total
from bunkhouse.llm.feistel import Feistel
from bunkhouse.llm.rows import pack, unpack

# A character is only ever exchanged for one of the same alphabet.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
)

# Dates are permuted among the 150 * 487 days from 1900-01-01 to 2100-01-01.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (150, 487)

# The lowest value and the number of values of an address octet with one, two and three digits.
_OCTET_FLOORS = [0, 10, 100]
_OCTET_RADICES = [10, 90, 156]

# Social security numbers have the areas 1 to 899 except 666, the groups 1 to 99 and the serials 1 to 9999.
_UNUSED_AREA = 666
_SSN_RADICES = [898, 99, 9999]


def pseudonymize(docs: DataFrame, key: str, *, text: str = "text") -> DataFrame:
    """Replace the personal data in ``text`` and add ``pii``: the ``kind``, ``start`` and ``end`` of each value.

    The kinds are ``email``, ``iban``, ``card``, ``ssn``, ``ipv4``, ``date`` and ``phone``. What fails its
    check (Luhn, modulo 97, the calendar, the number ranges) stays as it is. A pseudonym passes the same
    check and has the same length and separators, so offsets, which count code points with an exclusive
    end, hold in both texts. Spellings of one card, phone number or date get the same digits or day.

    A null text stays null and, like an empty one, has no findings. Whoever can read the query plan can
    undo the pseudonyms, so guard event logs as you guard the key.
    """
    return _rewrite(docs, Feistel(key), text)


def restore(docs: DataFrame, key: str, *, text: str = "text") -> DataFrame:
    """Undo ``pseudonymize`` with the same key. The result has the same columns."""
    return _rewrite(docs, Feistel(key, inverse=True), text)


def _rewrite(docs: DataFrame, permute: Feistel, text: str) -> DataFrame:
    found = pack(docs, text).withColumn(
        "found", matches(coalesce("text", lit("")), _PII_PATTERN)
    )
    pieces = found.select(
        "row",
        when(size("found") > 0, split("text", _PII_PATTERN))
        .otherwise(array("text"))
        .alias("gaps"),
        transform("found", lambda value: _build_replacement(value, permute)).alias(
            "values"
        ),
    )
    joined = pieces.select(
        "row",
        "values",
        zip_with(
            "gaps", "values.value", lambda gap, value: concat(gap, nvl(value, lit("")))
        ).alias("parts"),
    )

    def finding(value: Column, end: Column) -> Column:
        return struct(
            value["kind"].alias("kind"),
            (end - length(value["value"])).alias("start"),
            end.alias("end"),
        )

    ends = let(transform("parts", lambda part: length(part)), running_sums)
    findings = F.filter(
        zip_with("values", ends, finding), lambda value: value["kind"].isNotNull()
    )
    rewritten = when(col("parts")[0].isNotNull(), array_join("parts", ""))
    return unpack(joined.withColumn("text", rewritten), text, pii=findings)


def _build_replacement(value: Column, permute: Feistel) -> Column:
    """The ``kind`` and new ``value`` by the first format that accepts the match, or the match without a kind."""

    def tagged(kind: Column, result: Column) -> Column:
        return when(
            result.isNotNull(), struct(kind.alias("kind"), result.alias("value"))
        )

    def attempt(form: _PiiFormat) -> Column:
        rewritten = let(form.rewrite(value, permute), partial(tagged, lit(form.kind)))
        return when(value.rlike(f"^(?:{form.pattern})$"), rewritten)

    return coalesce(*map(attempt, _FORMATS), tagged(lit(None).cast("string"), value))


def _rewrite_email(value: Column, permute: Feistel) -> Column:
    """Mailbox and host are permuted apart, so that addresses of one host stay together. The top domain stays."""
    mailbox, host, top = (
        regexp_extract(value, r"(.*@)(.*)(\.[^.]*)", group) for group in (1, 2, 3)
    )
    return concat(
        _permute_alphanumerics(mailbox, permute, "mailbox"),
        _permute_alphanumerics(host, permute, "host"),
        top,
    )


def _rewrite_iban(value: Column, permute: Feistel) -> Column:
    """The country and any bank letters stay."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def with_check(new: Column) -> Column:
        return concat(
            country,
            format_string("%02d", 98 - _modulo_97(concat(new, country, lit("00")))),
            new,
        )

    valid = (with_check(account) == value) & length(replace(value, lit(" "))).between(
        15, 34
    )
    return when(
        valid,
        let(
            _replace_digits(
                account, _permute_digits(_extract_digits(account), permute, "iban")
            ),
            with_check,
        ),
    )


def _rewrite_card(value: Column, permute: Feistel) -> Column:
    """The first digit, which names the industry, stays."""

    def with_check(digits: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            reverse(digits), lambda d, i: when(i % 2 == 0, doubled[d]).otherwise(d)
        )
        return array_append(digits, pmod(-total(terms), 10))

    def rewritten(digits: Column) -> Column:
        valid = with_check(F.slice(digits, 1, size(digits) - 1)) == digits
        account = _permute_digits(F.slice(digits, 2, size(digits) - 2), permute, "card")
        return when(
            valid,
            _replace_digits(value, let(array_prepend(account, digits[0]), with_check)),
        )

    return let(_extract_digits(value), rewritten)


def _rewrite_ssn(value: Column, permute: Feistel) -> Column:
    area, group, serial = (split(value, "-")[place].cast("int") for place in range(3))
    valid = area.between(1, 899) & (area != _UNUSED_AREA) & (group > 0) & (serial > 0)
    places = array(area - 1 - (area > _UNUSED_AREA).cast("int"), group - 1, serial - 1)

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] + 1 >= _UNUSED_AREA).cast("int")
        return format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    return when(valid, let(permute(places, lit(_SSN_RADICES), "ssn"), written))


def _rewrite_ipv4(value: Column, permute: Feistel) -> Column:
    """Each octet keeps its number of digits."""
    octets = split(value, r"\.")
    floors = transform(octets, lambda octet: lit(_OCTET_FLOORS)[length(octet) - 1])
    radices = transform(octets, lambda octet: lit(_OCTET_RADICES)[length(octet) - 1])
    places = zip_with(octets, floors, lambda octet, floor: octet.cast("int") - floor)
    valid = array_min(
        zip_with(places, radices, lambda place, radix: place.between(0, radix - 1))
    )
    new = zip_with(
        permute(places, radices, "ipv4"),
        floors,
        lambda place, floor: (place + floor).cast("string"),
    )
    return when(valid, array_join(new, "."))


def _rewrite_date(layout: str, value: Column, permute: Feistel) -> Column:
    year, month, day = (
        substring(value, layout.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    number = datediff(
        concat_ws("-", year, month, day).try_cast("date"), lit(_FIRST_DAY)
    )
    high, low = _DAY_RADICES
    places = permute(
        array(F.floor(number / low), number % low), lit([high, low]), "date"
    )
    new = let(
        places,
        lambda new: date_add(lit(_FIRST_DAY), (new[0] * low + new[1]).cast("int")),
    )
    return when(
        number.between(0, high * low - 1),
        date_format(new.cast("timestamp_ntz"), layout),
    )


def _rewrite_phone(value: Column, permute: Feistel) -> Column:
    """A country code stays. Without a separator after it, that is its first digit."""
    country = regexp_extract(value, r"^\+(?:\d{1,3}(?!\d)|\d)", 0)
    national = substr(value, length(country) + 1)
    new = _replace_digits(
        national, _permute_digits(_extract_digits(national), permute, "phone")
    )
    return when(size(_extract_digits(value)).between(8, 15), concat(country, new))


def _extract_digits(value: Column) -> Column:
    return matches(value, r"\d").cast("ARRAY<BIGINT>")


def _permute_digits(digits: Column, permute: Feistel, tweak: str) -> Column:
    return permute(digits, array_repeat(lit(10), size(digits)), tweak)


def _replace_digits(template: Column, digits: Column) -> Column:
    """``template`` with its digits exchanged for others, in order."""
    return array_join(
        zip_with(
            split(template, r"\d"), digits, lambda gap, new: concat_ws("", gap, new)
        ),
        "",
    )


def _permute_alphanumerics(value: Column, permute: Feistel, tweak: str) -> Column:
    """Permute the letters and digits, each within its alphabet. Case has no effect on the outcome and is kept."""
    symbols = matches(value, ".")

    def alphabet_of(symbol: Column) -> Column:
        return nvl(
            get(
                F.filter(
                    lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(symbol)
                ),
                0,
            ),
            symbol,
        )

    def respell(alphabets: Column) -> Column:
        places = zip_with(
            symbols, alphabets, lambda symbol, alphabet: position(symbol, alphabet) - 1
        )
        new = permute(
            places, transform(alphabets, lambda alphabet: length(alphabet)), tweak
        )
        return array_join(
            zip_with(
                alphabets,
                new,
                lambda alphabet, place: substring(alphabet, place + 1, 1),
            ),
            "",
        )

    return let(transform(symbols, alphabet_of), respell)


def _modulo_97(value: Column) -> Column:
    """The remainder of the number in which each letter stands for two digits, from A = 10."""
    numbers = transform(
        matches(value, "[0-9A-Z]"), lambda symbol: conv(symbol, 36, 10).cast("int")
    )
    return aggregate(
        numbers,
        lit(0),
        lambda rest, n: (rest * when(n < 10, 10).otherwise(100) + n) % 97,
    )


@dataclass(frozen=True)
class _PiiFormat:
    """``rewrite`` gives the pseudonym of a match of ``pattern``, or null if the match is not valid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Feistel], Column]


_EMAIL_FORMAT = _PiiFormat(
    "email",
    r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    _rewrite_email,
)
_NUMERIC_FORMATS = (
    _PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){1,6}(?: \d{1,3})?)",
        _rewrite_iban,
    ),
    _PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _rewrite_card,
    ),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    _PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _rewrite_ipv4),
    _PiiFormat("date", r"\d{4}-\d\d-\d\d", partial(_rewrite_date, "yyyy-MM-dd")),
    _PiiFormat("date", r"\d{4}/\d\d/\d\d", partial(_rewrite_date, "yyyy/MM/dd")),
    _PiiFormat("date", r"\d\d/\d\d/\d{4}", partial(_rewrite_date, "MM/dd/yyyy")),
    _PiiFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_rewrite_date, "dd.MM.yyyy")),
    _PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1(?: \d{3}){2}[ -]\d{4}",
        _rewrite_phone,
    ),
    _PiiFormat(
        "phone",
        r"\+[1-9](?:\d{7,14}|\d{0,2} \(?\d{1,4}\)?(?:(?:[ -]\d{2,4}){2,4}|[ -]\d{5,8}))",
        _rewrite_phone,
    ),
)
_FORMATS = (_EMAIL_FORMAT, *_NUMERIC_FORMATS)

# A number must not be part of a word or of a longer dotted number. A time of day may follow a date.
_NUMERIC_PATTERN = "|".join(form.pattern for form in _NUMERIC_FORMATS)
_PII_PATTERN = (
    rf"(?<![\p{{L}}\d])(?:(?<![._%+-]){_EMAIL_FORMAT.pattern}"
    rf"|(?=[\d(+A-Z])(?<!\d\.)(?:{_NUMERIC_PATTERN})(?:(?=T\d)|(?![\p{{L}}\d]|\.\d)))"
)
