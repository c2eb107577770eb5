"""Tests for PII pseudonymization. All numbers, dates and addresses are synthetic."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tabmill.llm.pseudonyms import FeistelCipher, pseudonymize, restore
from tabmill.llm.queries import SAMPLE_PSEUDONYM_KEY, pseudonymized_texts
from tests.llm.support import (
    DOC_SCHEMA,
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, evaluate_expression

KEY = "a key for the tests"
PII_SAMPLES = {
    "Ann.Lee+7@mail.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "123-45-6789": "ssn",
    "198.51.100.7": "ipv4",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "3/4/1984": "date",
    "1.12.1984": "date",
    "+1 (017) 555-0142": "phone",
    "+44 20 7946 0958": "phone",
}


def pseudonymize_texts(table, texts, key=KEY):
    rows = collect_by_id(pseudonymize(table(DOC_SCHEMA, enumerate(texts)), key))
    return [rows[doc_id] for doc_id in sorted(rows)]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def test_feistel_cipher_permutes_entire_domain(spark):
    rows = [[a, b, c] for a in range(7) for b in range(2) for c in range(26)]
    permute_expr = FeistelCipher(KEY).permute(
        F.col("value"), F.lit([7, 2, 26]), F.lit("tweak")
    )
    outputs = evaluate_expression(spark, permute_expr, rows, "array<int>")
    assert sorted(outputs) == rows
    assert sum(output == row for output, row in zip(outputs, rows)) < 10


def test_pseudonyms_are_valid_format_preserving_and_reversible(table):
    texts = [f"é ({value})." for value in PII_SAMPLES]
    pseudonymized = pseudonymize_texts(table, texts)
    for text, pii_type, row in zip(texts, PII_SAMPLES.values(), pseudonymized):
        assert row.text != text and shape(row.text) == shape(text)
        assert row.findings == [
            (pii_type, row.text.removeprefix("é (").removesuffix(")."))
        ]
    restored = restore(
        table(DOC_SCHEMA, [(row.doc_id, row.text) for row in pseudonymized]), KEY
    )
    assert_rows(restored, list(enumerate(texts)))


def test_pseudonyms_have_valid_check_digits(table):
    originals = ["378282246310005", "GB82WEST12345698765432"]
    card, iban = (row.text for row in pseudonymize_texts(table, originals))
    assert (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1]))
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_pseudonyms_are_consistent_across_formats(table):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "1984-02-29T10:30",
        "29.02.1984",
    ]
    texts += ["ann@example.com", "ANN@EXAMPLE.COM"]
    plain, dashed, iso, dotted, lower, upper = (
        row.text for row in pseudonymize_texts(table, texts)
    )
    assert plain == dashed.replace("-", "")
    assert iso == "-".join(reversed(dotted.split("."))) + "T10:30"
    assert lower == upper.lower()
    assert pseudonymize_texts(table, texts[:1], "another key")[0].text != plain


def test_distinct_dates_get_distinct_pseudonyms(table):
    dates = [date(1900, 1, 1) + timedelta(n) for n in [*range(0, 73_049, 97), 73_048]]
    (row,) = pseudonymize_texts(table, [" ".join(map(str, dates))])
    pseudonymized_dates = {date.fromisoformat(text) for text in row.text.split()}
    assert len(row.findings) == len(pseudonymized_dates) == len(dates)
    assert (
        1900 <= min(pseudonymized_dates).year and max(pseudonymized_dates).year <= 2099
    )


def test_unpadded_and_day_first_dates_are_permuted_within_format(table):
    dates = [date(1900, 1, 1) + timedelta(n) for n in range(0, 73_049, 149)]
    formatted_dates = {f"{d.month}/{d.day}/{d.year}" for d in dates} | {
        f"{d:%d/%m/%Y}" for d in dates
    }
    text = " ".join(sorted(formatted_dates))
    (row,) = pseudonymize_texts(table, [text])
    assert len(row.findings) == len(set(row.text.split())) == len(formatted_dates)
    assert shape(row.text) == shape(text)
    assert_rows(restore(table(DOC_SCHEMA, [(0, row.text)]), KEY), [(0, text)])


def test_detects_pii_next_to_other_words_and_numbers(table):
    cases = [
        ("", "ES91 2100 0418 4502 0005 1332", " BIC X"),
        ("", "BE68539007547034", " EUR 100"),
        ("in 2024 ", "4111 1111 1111 1111", " 1225"),
        ("AB12 ", "4111 1111 1111 1111", ""),
    ]
    rows = pseudonymize_texts(
        table, [text for case in cases for text in (case[1], "".join(case))]
    )
    for (prefix, value, suffix), standalone, embedded in zip(
        cases, rows[::2], rows[1::2]
    ):
        assert (
            standalone.text != value
            and embedded.text == prefix + standalone.text + suffix
        )


def test_invalid_pii_candidates_are_unchanged(table):
    texts = [
        "4111 1111 1111 1112",
        "DE88 3704 0044 0532 0130 00",
        "666-12-3456",
        "123-00-4567",
    ]
    texts += [
        "1.2.3.256",
        "1.2.3.4.5",
        "01.2.3.4",
        "2023-02-30",
        "1066-10-14",
        "x378282246310005",
    ]
    assert [(row.text, row.findings) for row in pseudonymize_texts(table, texts)] == [
        (t, []) for t in texts
    ]


def test_sample_pii_is_replaced_and_restored(spark, data_dir):
    originals = {row["doc_id"]: row["text"] or "" for row in read_sample_rows(data_dir)}
    result = pseudonymized_texts(spark, data_dir)
    pii_pattern = r"\S+@\w+\.example\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    leak_flags = [
        value in row.text
        for row in result.collect()
        for value in re.findall(pii_pattern, originals[row.doc_id])
    ]
    assert leak_flags and not any(leak_flags)
    assert_rows(restore(result, SAMPLE_PSEUDONYM_KEY), originals.items())


def test_handles_edge_case_rows(table):
    long_text = f"{generate_text(0, 100_000)} {'a' * 100_000} 123-45-6789"
    rows = [(1, None), (2, ""), (None, "123-45-6789"), (3, long_text), (3, long_text)]
    result = pseudonymize(with_conflicting_columns(table(DOC_SCHEMA, rows)), KEY)
    sizes = result.select("doc_id", F.length("text"), F.size("findings"))
    assert_rows(
        sizes, [(1, 0, 0), (2, 0, 0), (None, 11, 1), *[(3, len(long_text), 1)] * 2]
    )
    assert pseudonymize(table(DOC_SCHEMA, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(table(DOC_SCHEMA, rows), "")
