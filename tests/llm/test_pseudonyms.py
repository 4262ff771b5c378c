"""Round-trip tests for PII pseudonymization. All keys, addresses and numbers are synthetic."""

import datetime
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from platterwatch.llm import pseudonyms
from platterwatch.llm.feistel import Permutation
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    get_query_plan,
    generate_text,
)
from tests.support import assert_same_rows

KEY = b"test key"
PII_TYPE_BY_VALUE = {
    "Jo.Doe+7@mail.example.com": "email",
    "élève.34@mail7.example.org": "email",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "+1 (017) 555-0113": "phone",
    "202.555.0113": "phone",
    "+44 20 7946 0958": "phone",
    "123-45-6789": "ssn",
    "192.0.2.17": "ipv4",
    "2000-02-29": "date",
    "31.12.1999": "date",
}


def pseudonymize_text(text, key=KEY):
    return pseudonyms.substitute_pii(text, key)[0]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.mark.parametrize("size", [2, 3, 10, 17, 256, 1000])
def test_permutation_is_bijective_and_step_has_no_fixed_points(size):
    permutation = Permutation(KEY, "test", size)
    values = list(range(size))
    stepped = [permutation.step(value, 1) for value in values]
    assert sorted(map(permutation.encrypt, values)) == sorted(stepped) == values
    assert [permutation.step(value, -1) for value in stepped] == values
    assert all(value != successor for value, successor in enumerate(stepped))


@pytest.mark.parametrize(("value", "kind"), PII_TYPE_BY_VALUE.items())
@given(key=st.binary(min_size=1))
def test_pseudonym_is_distinct_valid_and_format_preserving(value, kind, key):
    text = f"😀 ({value})."
    pseudonymized, spans = pseudonyms.substitute_pii(text, key)
    assert spans == [(3, 3 + len(value), kind)]
    assert pseudonymized != text and shape(pseudonymized) == shape(text)
    assert pseudonyms.substitute_pii(pseudonymized, key, -1) == (text, spans)


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text):
        return re.sub(r"\D", "", pseudonymize_text(text))

    assert get_pseudonym_digits("4111 1111 1111 1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert get_pseudonym_digits("+1 (202) 555-0113") == "1" + get_pseudonym_digits(
        "202-555-0113"
    )
    assert (
        pseudonymize_text("JO@EXAMPLE.COM")
        == pseudonymize_text("jo@example.com").upper()
    )
    pseudonym_date = datetime.date.fromisoformat(
        pseudonymize_text("1985-03-07T10:00")[:10]
    )
    assert (
        pseudonymize_text("07.03.1985 03/07/1985")
        == f"{pseudonym_date:%d.%m.%Y %m/%d/%Y}"
    )
    assert pseudonymize_text("4111111111111111") != pseudonymize_text(
        "4111111111111111", b"another key"
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-45-6789",
        "192.0.2.256",
        "1.2.3.4.5",
        "2001-02-29",
        "1066-10-14",
        "0.4111111111111111",
        "ab4111111111111111cd",
        "Licensed under CC BY-NC 4.0. @someone",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert pseudonyms.substitute_pii(text, KEY) == (text, [])


def test_pseudonymize_and_restore_round_trip(spark, capsys):
    pii_text = " ".join(reversed(PII_TYPE_BY_VALUE))
    clean_text = generate_text(1, 50)
    long_text = f"{'x' * 500_000} {'1' * 100_000} {generate_text(2, 50_000)} {pii_text}"
    rows = [
        *[(1, pii_text)] * 2,
        (2, None),
        (None, ""),
        (4, clean_text),
        (5, long_text),
    ]
    docs_df = documents(spark, rows)
    pseudonymized_df = pseudonyms.pseudonymize(docs_df, KEY)
    texts = {
        row.doc_id: row.text
        for row in assert_columns_preserved(
            pseudonymized_df.drop("pseudonyms"), docs_df
        )
    }

    assert (texts[2], texts[None], texts[4]) == (None, "", clean_text)
    assert texts[5].endswith(texts[1]) and not [
        value for value in PII_TYPE_BY_VALUE if value in texts[1]
    ]
    assert_same_rows(
        pseudonyms.restore(pseudonymized_df, KEY).select("doc_id", "text"), rows
    )
    assert "Exchange" not in get_query_plan(pseudonymized_df, capsys)


def test_empty_table_and_empty_key(spark):
    assert pseudonyms.pseudonymize(documents(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonyms.pseudonymize(documents(spark, []), b"")
