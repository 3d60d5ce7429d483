"""All PII in these tests is synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from milepost.llm import plans
from milepost.llm.feistel import FeistelCipher
from milepost.llm.pii import pseudonymise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_values_by_doc_id,
    create_documents_df,
    get_physical_plan,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import create_df


def pseudonymise_texts(spark, texts, secret="test secret"):
    return get_values_by_doc_id(
        pseudonymise(create_documents_df(spark, texts, partitions=8), secret), "text"
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(text):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def iban(text):
    normalised = text.replace(" ", "")
    return (
        int(
            "".join(
                str(int(character, 36)) for character in normalised[4:] + normalised[:4]
            )
        )
        % 97
        == 1
    )


VALID_PII_CASES = [
    ("card", "4111111111111111", luhn),
    ("card", "5500 0000 0000 0004", luhn),
    ("card", "3782-822463-10005", luhn),
    ("card", "9792 0200 0000 0001", luhn),
    ("card", "8171999927660000", luhn),
    ("iban", "NO93 8601 1117 947", iban),
    ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", iban),
    ("iban", "GB82WEST12345698765432", iban),
    ("iban", "DE89 3704 0044 0532 0130 00", iban),
    ("phone", "+1 (312) 555-0147", re.compile(r"\+1 \([2-9]..\) [2-9]").match),
    ("phone", "312.555.0147", re.compile(r"[2-9]..\.[2-9]").match),
    ("phone", "+44 20 7946 0958", re.compile(r"\+44 ").match),
    ("ssn", "123-45-6789", re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match),
    ("ip", "192.0.2.17", ipaddress.ip_address),
    (
        "email",
        "Jane.Doe42@mail.example.com",
        re.compile(r".*@mail\.example\.com").fullmatch,
    ),
    ("date", "1984-02-29", date.fromisoformat),
    ("date", "02/29/1984", lambda text: datetime.strptime(text, "%m/%d/%Y")),
    ("date", "29.02.1984", lambda text: datetime.strptime(text, "%d.%m.%Y")),
]


def test_pseudonyms_are_valid_and_preserve_format(spark):
    result = pseudonymise(
        create_documents_df(
            spark, [f"é ({value})." for _, value, _ in VALID_PII_CASES]
        ),
        "test secret",
    )
    for (kind, value, is_valid), row in zip(
        VALID_PII_CASES, sorted(result.collect()), strict=True
    ):
        pseudonym = row.text.removeprefix("é (").removesuffix(").")
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        ), (value, pseudonym)
        assert row.pii_kinds == [kind]


def test_invalid_values_and_non_pii_texts_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-12-3456",
        "123-00-6789",
        "256.1.1.1",
        "1.2.3.4.5",
    ]
    texts += [
        "2023-02-29",
        "13/13/2020",
        "(112) 555-0147",
        "id4111111111111111",
        "0.4111111111111111",
        "a@b",
    ]
    texts += EDGE_CASE_TEXTS
    result = pseudonymise(create_documents_df(spark, texts), "test secret")
    assert sorted(result.collect()) == [
        (doc_id, text, []) for doc_id, text in enumerate(texts)
    ]


def test_detects_pii_adjacent_to_numbers_and_words(spark):
    values = [
        "4111 1111 1111 1111",
        "5500 0000 0000 0004",
        "3782 822463 10005",
        "BE68 5390 0754 7034",
        "1984-02-29",
    ]
    templates = [
        "in 2024 {0}",
        "order 4533 {0} 1226",
        "{0} {1}",
        "{0} 4533 {1}",
        "{0} {2}",
        "{0} {4}",
        "{0} 12345",
    ]
    templates += [
        "{3} BANK",
        "{3} 250",
        "{3} {0}",
        "{3} {3}",
        " ".join(["{0} {1}"] * 20),
    ]
    actual = pseudonymise_texts(
        spark, [*values, *(template.format(*values) for template in templates)]
    )
    pseudonyms = actual[: len(values)]
    assert not set(pseudonyms) & set(values)
    assert actual[len(values) :] == [
        template.format(*pseudonyms) for template in templates
    ]


def test_timestamps_isbns_and_year_lists_are_not_detected_as_cards(spark):
    texts = [
        f"{prefix}{digit}"
        for prefix in ("2024013112000", "170670240000000", "978000000000")
        for digit in range(10)
    ]
    texts.append(" ".join(map(str, range(1990, 2060))))
    assert sum(map(luhn, texts[:30])) == 3 and pseudonymise_texts(spark, texts) == texts


def test_pseudonyms_are_consistent_across_documents_and_formats(strained_spark):
    cards = [
        "pay 4111111111111111",
        "4111 1111 1111 1111 or",
        "卡4111-1111-1111-1111号",
    ]
    phones = ["+1 (312) 555-0147", "312-555-0147", "+13125550147"]
    dates = {
        "2001-03-07": "%Y-%m-%d",
        "3/7/2001": "%m/%d/%Y",
        "March 7, 2001": "%B %d, %Y",
        "7 March 2001": "%d %B %Y",
    }
    dates["2001-03-07T00:00"] = "%Y-%m-%dT%H:%M"
    actual = pseudonymise_texts(
        strained_spark, [*cards, *phones, "kim@example.org", "KIM@Example.org", *dates]
    )
    assert (
        len({extract_digits(text) for text in actual[:3]})
        == len({extract_digits(text)[-10:] for text in actual[3:6]})
        == 1
    )
    assert actual[6] == actual[7].lower() != "kim@example.org"
    pseudonymised_dates = {
        datetime.strptime(text, date_format)
        for text, date_format in zip(actual[8:], dates.values(), strict=True)
    }
    assert len(pseudonymised_dates) == 1 and pseudonymised_dates != {
        datetime(2001, 3, 7)
    }


def test_different_secrets_produce_different_pseudonyms(spark):
    values = [value for _, value, _ in VALID_PII_CASES]
    assert not set(pseudonymise_texts(spark, values, "one")) & set(
        pseudonymise_texts(spark, values, "another")
    )
    with pytest.raises(ValueError, match="secret"):
        FeistelCipher("")


def test_logs_fallback_to_default_secret(spark, caplog):
    session = spark.newSession()
    default_secret = plans.get_pseudonym_secret(session)
    session.conf.set(plans.SECRET_CONF_KEY, "test secret")
    assert plans.get_pseudonym_secret(session) == "test secret" != default_secret
    assert caplog.text.count(plans.SECRET_CONF_KEY) == 1


@pytest.mark.parametrize("sizes", [(7,), (3, 11), (5, 2, 9, 4)])
def test_feistel_cipher_permutes_entire_domain(spark, sizes):
    domain = [
        list(symbols) for symbols in product(*(range(1, size + 1) for size in sizes))
    ]
    permuted = FeistelCipher("test secret").permute(
        F.col("symbols"), lambda _, i: (1, F.lit(list(sizes))[i]), F.lit("tweak")
    )
    df = create_df(spark, "doc_id LONG, symbols ARRAY<INT>", enumerate(domain))
    actual = get_values_by_doc_id(df.withColumn("moved", permuted), "moved")
    assert sorted(actual) == domain != actual


def test_date_pseudonyms_are_a_permutation_of_1900_to_2099(spark):
    dates = [str(date(1900, 1, 1) + timedelta(offset)) for offset in range(73_049)]
    actual = " ".join(
        pseudonymise_texts(
            spark, [" ".join(dates[i : i + 1000]) for i in range(0, len(dates), 1000)]
        )
    ).split()
    assert sorted(actual) == dates and dates[-1] == "2099-12-31"
    assert (
        sum(
            pseudonym == original
            for pseudonym, original in zip(actual, dates, strict=True)
        )
        < 10
    )


def test_replaces_pii_at_end_of_long_text(spark):
    filler = f"{generate_text(1, 200_000)} {'a' * 200_000} {'7' * 200_000} "
    short_result, long_result = pseudonymise_texts(
        spark, ["192.0.2.17", filler + "192.0.2.17"]
    )
    assert long_result == filler + short_result


def test_plan_replaces_all_pii_without_python_udfs_or_shuffle(spark, capsys):
    result = plans.pii_pseudonyms(spark, get_sample_dir())
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(result, capsys)
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    originals = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    rows = result.collect()
    for row in rows:
        original = originals[row.doc_id]
        valid = [
            not value.isdigit() or (value[:2] > "20" and luhn(value))
            for value in pii_pattern.findall(original)
        ]
        changed = [
            old != new
            for old, new in zip(
                pii_pattern.findall(original),
                pii_pattern.findall(row.text),
                strict=True,
            )
        ]
        assert changed == valid and row.n_pii == sum(valid)
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", original)
    assert len(rows) == len(originals) and sum(row.n_pii for row in rows) > 20
