"""Tests for credential scanning. All keys and passwords are fake and grant no access."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

from stationflow.llm.credentials import scan_credentials
from stationflow.llm.queries import credential_report
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.feeds import make_arrow_table
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    documents,
    edge_case_rows,
    sha256,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def test_verdict_depends_on_distinct_owner_count(spark):
    owners_by_secret = {
        "Zq81mTx0vb": [f"owner{i}" for i in range(5)],
        "Rk27pWn5sd": ["one"] * 9,
        "Hy64cLf3ge": ["one", "other"],
        "Jb90uNa2io": [None] * 6,
        "changeme42": ["one"],
        "aaaabbbb": ["one"],
    }
    occurrences = [
        (f"password: {secret}", owner)
        for secret, owners in owners_by_secret.items()
        for owner in owners
    ]
    rows = [(doc_id, *occurrence) for doc_id, occurrence in enumerate(occurrences)]
    scanned_df = scan_credentials(documents(spark, rows + rows[:8], DOCUMENT_SCHEMA))
    verdicts = {
        (
            text[finding["value_start"] : finding["value_end"]],
            finding["n_owners"],
            finding["n_repositories"],
            finding["verdict"],
        )
        for text, (finding,) in collect_sorted_rows(scanned_df, "text", "findings")
    }
    assert verdicts == {
        ("Zq81mTx0vb", 5, 5, "example"),
        ("Rk27pWn5sd", 1, 9, "live"),
        ("Hy64cLf3ge", 2, 2, "shared"),
        ("Jb90uNa2io", 1, 6, "live"),
        ("changeme42", 1, 1, "placeholder"),
        ("aaaabbbb", 1, 1, "placeholder"),
    }
    assert_passthrough_columns_preserved(scanned_df)


def test_detects_additional_credential_types_with_code_point_offsets(spark):
    secret = "Zq81mTx0vbRk27pWn5sdHy64"
    texts = {
        "service": f"ghp_{secret}",
        "bearer": f"Bearer {secret}",
        "web_token": f"eyJ{secret}.eyJ{secret}.{secret}",
        "url": f"https://kim:{secret}@db.example.test",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{secret}\n{secret}\n-----END PRIVATE KEY-----",
    }
    rows = [
        (doc_id, f"\U0001f511é {text} ", kind)
        for doc_id, (kind, text) in enumerate(texts.items())
    ]
    for kind, text, (finding,) in collect_sorted_rows(
        scan_credentials(documents(spark, rows, DOCUMENT_SCHEMA)),
        "source",
        "text",
        "findings",
    ):
        assert (
            finding["kind"] == kind
            and secret in text[finding["value_start"] : finding["value_end"]]
        )


def test_report_includes_all_reference_pattern_matches(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "=",
        " : ",
        '"',
        "é ",
        "AKIA",
        "0123456789AB",
        "0123456789ab",
        "x",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(300)
    ] + edge_case_rows()
    pq.write_table(
        make_arrow_table([(*row, None) for row in rows], DOCUMENT_SCHEMA),
        tmp_path / "documents.parquet",
    )

    expected, labels = [], {}
    for doc_id, text in rows:
        spans = [
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        ]
        labels[doc_id] = [label for *_, label in sorted(spans)]
        counts = (
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        )
        expected.append((doc_id, *counts, sha256(",".join(labels[doc_id]))))
    report = collect_sorted_rows(credential_report(spark, str(tmp_path)))
    assert_same_rows([row[:5] for row in report], expected)
    for doc_id, *_, reported_spans in (row[:6] for row in report):
        assert [
            span
            for span in reported_spans.split(",")
            if span.startswith(tuple(REFERENCE_PATTERNS))
        ] == labels[doc_id]
    assert any("live:" in row[5] for row in report)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(scan_credentials(documents(spark, [], DOCUMENT_SCHEMA)))
        == []
    )
