"""Tests for format-preserving, consistent and reversible pseudonymisation. All PII is synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address, IPv6Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from ordermill.llm.feistel import FeistelCipher
from ordermill.llm.pii import pseudonymise, restore
from tests.llm.corpus import (
    make_documents,
    make_df,
    make_edge_case_documents,
    uses_python_workers,
)

SECRET_KEY = "a key made up for this test"

PII_VALUES = {
    "Jo.Doe+7@mail8.example.com": "email",
    "josé@example.com": "email",
    "Élodie.Müller@bücher.example.org": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "+1 (988) 555-2485": "phone",
    "988.555.2485": "phone",
    "+49 30 1234567": "phone",
    "078-05-1120": "ssn",
    "192.0.2.44": "ip",
    "2001:db8:85a3:0:0:8a2e:370:7334": "ipv6",
    "2001:DB8::8A2E:7334": "ipv6",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
}

NON_PII_TEXTS = [
    "4111111111111112 fails its check, as does DE88 3704 0044 0532 0130 00",
    "2001-02-29, 13/13/2000, 666-05-1120, 300.1.1.1 and 1.2.3.4.5",
    "Version 2.0, 1,299.00 or 1234567890, id x4111111111111111, me @ home",
    "face::add, 2022:09:05 12:30:45, 2022:09:05:12:30:45 and items[2000::2]",
]


def collect_texts(df) -> list[str]:
    return [row.text for row in df.collect()]


def shape(text: str) -> str:
    for char_class in ["0-9", "a-z", "A-Z", "ß-öø-ÿ", "À-ÖØ-Þ"]:
        text = re.sub(f"[{char_class}]", char_class[0], text)
    return text


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    return dict(
        zip(
            PII_VALUES,
            collect_texts(pseudonymise(make_documents(spark, PII_VALUES), SECRET_KEY)),
            strict=True,
        )
    )


def test_feistel_cipher_is_invertible_permutation_of_domain(spark):
    radices = [3, 10, 1, 7]
    domain = [list(digits) for digits in product(*map(range, radices))]
    digits_df = make_df(spark, zip(domain), "digits array<int>")
    encrypted_col = FeistelCipher(SECRET_KEY).permute(
        F.col("digits"), F.lit(radices), "test"
    )
    decrypted_col = FeistelCipher(SECRET_KEY, backwards=True).permute(
        encrypted_col, F.lit(radices), "test"
    )
    permuted, restored = map(
        list,
        zip(*digits_df.select(encrypted_col, decrypted_col).collect(), strict=True),
    )
    assert sorted(permuted) == restored == domain != permuted


def test_pseudonyms_change_value_and_preserve_format(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)


def test_pseudonyms_are_valid(pseudonyms):
    card = [int(digit) for digit in reversed(pseudonyms["4111111111111111"])]
    assert (
        sum(card[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[1::2])
    ) % 10 == 0
    iban = pseudonyms["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(pseudonyms["192.0.2.44"])
    assert IPv6Address(pseudonyms["2001:DB8::8A2E:7334"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    national, international = (
        re.sub(r"\D", "", pseudonyms[n]) for n in ("988.555.2485", "+1 (988) 555-2485")
    )
    assert international == f"1{national}"
    expected_date = date.fromisoformat(pseudonyms["2000-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.2000"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["02/29/2000"], "%m/%d/%Y").date() == expected_date
    )


def test_detects_pii_in_free_text(spark, pseudonyms):
    def build_text(values):
        return "".join(f"😀 é ({value}), or\n語{value}. " for value in values)

    actual = pseudonymise(
        make_documents(spark, [build_text(PII_VALUES)]), SECRET_KEY, "spans"
    ).first()
    assert actual.text == build_text(pseudonyms.values())
    spans = [
        (pii_type, actual.text[start : start + length])
        for pii_type, start, length in actual.spans
    ]
    assert (
        spans[::2]
        == spans[1::2]
        == [(pii_type, pseudonyms[value]) for value, pii_type in PII_VALUES.items()]
    )


def test_adjacent_pii_values_are_both_replaced(spark, pseudonyms):
    pairs = list(product(PII_VALUES, repeat=2))
    actual = collect_texts(
        pseudonymise(make_documents(spark, map(" ".join, pairs)), SECRET_KEY)
    )
    assert [text for (a, b), text in zip(pairs, actual) if a in text or b in text] == []


def test_detects_pii_adjacent_to_uppercase_text(spark):
    texts = ["BE68 5390 0754 7034 BANK", "ref AB12 4111 1111 1111 1111"]
    actual = pseudonymise(make_documents(spark, texts), SECRET_KEY, "spans").collect()
    assert [row.spans for row in actual] == [[("iban", 0, 19)], [("card", 9, 19)]]


def test_restore_requires_correct_key(spark, pseudonyms):
    docs_df = make_documents(spark, pseudonyms.values())
    assert collect_texts(restore(docs_df, SECRET_KEY)) == list(PII_VALUES)
    assert not set(collect_texts(restore(docs_df, "another"))) & set(PII_VALUES)


def test_invalid_and_non_pii_values_are_unchanged(spark):
    actual = pseudonymise(
        make_documents(spark, NON_PII_TEXTS), SECRET_KEY, "spans"
    ).collect()
    assert [(row.text, row.spans) for row in actual] == [
        (text, []) for text in NON_PII_TEXTS
    ]


def test_handles_edge_case_and_empty_input_without_python_workers(spark):
    docs_df = make_edge_case_documents(spark)
    assert pseudonymise(docs_df, SECRET_KEY).collect() == docs_df.collect()
    assert pseudonymise(make_documents(spark, []), SECRET_KEY).collect() == []
    assert not uses_python_workers(pseudonymise(docs_df, SECRET_KEY, "spans"))
