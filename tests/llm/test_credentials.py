"""Tests for credential detection. All keys, passwords and hosts in this file are fake."""

import hashlib
import random
import re

from tabmill.llm.credentials import MAX_LINK_DISTANCE, find_credentials
from tabmill.llm.queries import credential_spans
from tests.llm.support import (
    DOC_SCHEMA,
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HIGH_CONFIDENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def assert_matches_python_reference(spark, data_dir, rows):
    actual = collect_by_id(credential_spans(spark, data_dir))
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(
                HIGH_CONFIDENCE_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        row = actual[doc_id]
        labels = [label for *_, label in spans]
        assert row[1:4] == tuple(
            sum(span[1] == rank for span in spans) for rank in range(3)
        )
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))


def detect_credential_kinds(table, *texts):
    findings = (
        find_credentials(table(DOC_SCHEMA, enumerate(texts))).orderBy("start").collect()
    )
    return [
        [row.kind for row in findings if row.doc_id == doc_id]
        for doc_id in range(len(texts))
    ]


def test_high_confidence_spans_match_reference_on_sample_data(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(data_dir)]
    assert_matches_python_reference(spark, data_dir, rows)


def test_high_confidence_spans_match_reference_on_fuzzed_input(spark, table, tmp_path):
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\n\n",
        "😀",
        "é",
        "AKIA",
    ]
    fragments += [
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:14],
        "0123456789ab",
        "beef",
        "XYZ123",
        "secret=",
        "user=ann ",
    ]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(300)] + [
        (300, None)
    ]
    table(DOC_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_python_reference(spark, str(tmp_path), rows)


def test_low_confidence_matches_require_nearby_complementary_match(table):
    assert detect_credential_kinds(
        table,
        "user = ann",
        "password = hunter2",
        "user = ann, host = db.example.com",
        "pwd = abcd, password = hunter2",
        "user = ann\npassword = hunter2\nhost = db.example.com",
        f"{FAKE_AWS_ACCESS_KEY} {'Made/Up+Key' * 3}MadeUp0",
        "see https://api.example.com/v1 with token = abcdefghijklmnop",
    ) == [
        [],
        [],
        [],
        [],
        ["account", "short_secret", "endpoint"],
        ["access", "bare_key"],
        ["endpoint", "assign"],
    ]


def test_links_connection_string_components(table):
    texts = [
        "😀 postgres://ann:hunter2@db.example.com:5432/shop",
        "redis://:hunter2@cache",
        "ssh://ann@git.example.com:22/work and https://example.com:8080/@ann",
    ]
    findings = (
        find_credentials(table(DOC_SCHEMA, enumerate(texts)))
        .orderBy("doc_id", "start")
        .collect()
    )
    assert [
        (texts[row.doc_id][row.start : row.end], row.partners) for row in findings
    ] == [
        ("ann", ["short_secret"]),
        ("hunter2", ["account", "endpoint"]),
        ("db.example.com:5432", ["short_secret"]),
        ("hunter2", ["endpoint"]),
        ("cache", ["short_secret"]),
    ]


def test_does_not_link_across_scopes_or_beyond_max_distance(table):
    gaps = [
        "\n\n",
        "\n \r\n",
        "\n[other]\n",
        "\n---\n",
        " " * (MAX_LINK_DISTANCE + 1),
        " " * MAX_LINK_DISTANCE,
        "\n",
    ]
    kinds = detect_credential_kinds(
        table, *(f"user = ann{gap}password = hunter2" for gap in gaps)
    )
    assert list(map(len, kinds)) == [0, 0, 0, 0, 0, 2, 2]


def test_handles_edge_case_rows(table):
    filler = generate_text(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, FAKE_AWS_ACCESS_KEY),
        (3, FAKE_AWS_ACCESS_KEY),
        (3, FAKE_AWS_ACCESS_KEY),
        (3, f"é {FAKE_AWS_ACCESS_KEY}"),
    ]
    docs = with_conflicting_columns(
        table(DOC_SCHEMA, [*rows, (4, f"{filler} {FAKE_AWS_ACCESS_KEY}")])
    )
    expected = [(None, 0, []), (3, 0, []), (3, 2, []), (4, len(filler) + 1, [])]
    assert_rows(find_credentials(docs).select("doc_id", "start", "partners"), expected)
    assert find_credentials(table(DOC_SCHEMA, [])).isEmpty()


def test_handles_many_matches_in_one_scope(table):
    assert (
        find_credentials(
            table(DOC_SCHEMA, [(1, "user=ann pwd=abcd " * 10_000)])
        ).count()
        == 20_000
    )
