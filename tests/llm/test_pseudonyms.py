"""Tests that pseudonymization is format-preserving, consistent and reversible with the key. All PII is synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from bunkhouse.llm.feistel import Feistel
from bunkhouse.llm.pseudonyms import pseudonymize, restore
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, collect_by_doc_id

KEY = "made-up key"
VALUES = {
    "ana.lind+news@mail.example.org": "email",
    "Zoë_99@example.com": "email",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "2000-02-29": "date",
    "02/29/2000": "date",
    "29.02.2000": "date",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "+4915112345678": "phone",
}
NON_PII_TEXTS = [
    *(
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-05-1120",
        "078-00-1120",
        "192.0.2.256",
        "192.0.02.1",
    ),
    *(
        "1.2.3.4.5",
        "2001-02-29",
        "13/01/2000",
        "1899-12-31",
        "0000-00-00",
        "x4111111111111111",
        "a@b",
        "+12 34 56",
    ),
]


def shape(text):
    return re.sub(
        r"[^\W\d_]",
        lambda match: "A" if match[0].isupper() else "a",
        re.sub(r"\d", "9", text),
    )


def luhn_checksum(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


@pytest.fixture(scope="module")
def pseudonyms(spark):
    result = pseudonymize(
        create_docs_df(spark, (f"🌱 é: {value}." for value in VALUES)), KEY
    )
    rows_by_value = dict(zip(VALUES, collect_by_doc_id(result, "text", "pii")))
    assert [spans for _, spans in rows_by_value.values()] == [
        [(pii_type, 5, 5 + len(value))] for value, pii_type in VALUES.items()
    ]
    return {
        value: text.removeprefix("🌱 é: ").removesuffix(".")
        for value, (text, _) in rows_by_value.items()
    }


def test_feistel_network_is_an_invertible_permutation(spark):
    domain = [
        list(digits) for digits in product(range(7), range(1), range(10), range(3))
    ]
    radices = lit([7, 1, 10, 3])
    domain_df = spark.createDataFrame(
        [(digits,) for digits in domain], "places ARRAY<INT>"
    )
    permuted_df = domain_df.select(
        *(Feistel(key)(col("places"), radices, "t").alias(key) for key in "ab")
    )
    permuted_a, permuted_b, restored = zip(
        *rows_of(
            permuted_df.withColumn(
                "c", Feistel("a", inverse=True)(col("a"), radices, "t")
            )
        )
    )
    assert sorted(permuted_a) == sorted(permuted_b) == list(restored) == domain
    assert (
        sum(a == b for a, b in zip(permuted_a, permuted_b)) < 8
        and sum(a == b for a, b in zip(permuted_a, domain)) < 8
    )


def test_pseudonyms_differ_from_input_but_preserve_format_and_validity(pseudonyms):
    assert all(
        pseudonym != value and shape(pseudonym) == shape(value)
        for value, pseudonym in pseudonyms.items()
    )
    by_type = {
        pii_type: [
            pseudonym
            for value, pseudonym in pseudonyms.items()
            if VALUES[value] == pii_type
        ]
        for pii_type in VALUES.values()
    }
    assert all(luhn_checksum(card) == 0 for card in by_type["card"]) and IPv4Address(
        *by_type["ipv4"]
    )
    for iban in by_type["iban"]:
        assert (
            int(
                "".join(
                    str(int(symbol, 36))
                    for symbol in iban[4:].replace(" ", "") + iban[:4]
                )
            )
            % 97
            == 1
        )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.findall(r"\d+", pseudonyms["+1 (202) 555-0143"]) == [
        "1",
        *pseudonyms["202-555-0143"].split("-"),
    ]
    date_formats = {
        "2000-02-29": "%Y-%m-%d",
        "02/29/2000": "%m/%d/%Y",
        "29.02.2000": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_adjacent_values_are_pseudonymized_independently(spark, pseudonyms):
    assert collect_by_doc_id(
        pseudonymize(create_docs_df(spark, [" ".join(VALUES)]), KEY), "text"
    ) == [" ".join(pseudonyms.values())]


def test_non_pii_and_edge_case_texts_are_unchanged(spark):
    texts = [*NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    assert collect_by_doc_id(
        pseudonymize(create_docs_df(spark, texts), KEY), "text", "pii"
    ) == [(text, []) for text in texts]


def test_long_text_with_random_pii_round_trips(strained):
    rng, values = random.Random(0), []
    for _ in range(300):
        card = str(rng.randrange(4 * 10**14, 5 * 10**14))
        values += [
            f"{card}{-luhn_checksum(card + '0') % 10}",
            str(IPv4Address(rng.getrandbits(32))),
            f"{date(1900, 1, 1) + timedelta(rng.randrange(73_050))}T10:00",
            f"{rng.choice([1, 665, 667, 899]):03d}-{rng.randint(1, 99):02d}-{rng.randint(1, 9999):04d}",
        ]
    texts = [", ".join([*values, *VALUES, *NON_PII_TEXTS])]
    ((pseudonymized, spans),) = collect_by_doc_id(
        pseudonymize(create_docs_df(strained, texts), KEY), "text", "pii"
    )
    assert len(spans) == len(values) + len(VALUES) and all(
        pseudonymized[start:end] != texts[0][start:end] for _, start, end in spans
    )
    assert (
        collect_by_doc_id(
            restore(create_docs_df(strained, [pseudonymized]), KEY), "text"
        )
        == texts
    )


def test_plan_has_no_python_udf_shuffle_or_plaintext_key(spark, sample_dir):
    plan = get_physical_plan(
        pseudonymize(spark.read.parquet(f"{sample_dir}/documents.parquet"), KEY)
    )
    assert not re.search("Python|Arrow|Exchange", plan) and KEY not in plan


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(create_docs_df(spark, []), "")
