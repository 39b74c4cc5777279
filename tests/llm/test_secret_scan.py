"""Tests that compare secret scanning with Python's ``re`` module. All credentials are fake."""

import hashlib
import random
import re

from assaygrid.llm.queries import secret_spans
from assaygrid.llm.secret_scan import (
    OwnershipConfig,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from assaygrid.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, make_docs, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted

# Fake values formatted as an access key, a hex token and a vendor token.
ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
VENDOR = "ghp_" + "madeUp" * 6
ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def find_reference_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_corpus_matches_reference_without_python_udfs(spark, tables, documents):
    result, expected = secret_spans(spark, tables), []
    for doc in documents:
        spans = find_reference_spans(doc["text"], group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized_spans))
    assert any(row[1] for row in expected)
    assert_same_rows(collect_sorted(result.drop("live_spans")), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        ("\U0001f600 API_KEY' = 'made-up'", (1, 0, 0), "assign:2:21", ""),
        (f"token={ACCESS}", (1, 1, 0), "assign:0:26,access:6:26", ""),
        (f"{HEX}apikey:{HEX}", (1, 0, 2), "hex:0:33,assign:32:71,hex:39:71", ""),
        (
            f"token={VENDOR} db://me:made-up@host",
            (1, 0, 0),
            "assign:0:46",
            ",vendor:6:46,url:55:62",
        ),
        ("token=token: abcdefg passwd=made-up", (1, 0, 0), "assign:21:35", ""),
        (None, (0, 0, 0), "", ""),
    ]
    docs = make_docs(spark, enumerate(text for text, *_ in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(base.encode()).hexdigest(),
            base + extra,
            base + extra,
        )
        for doc_id, (_, counts, base, extra) in enumerate(cases)
    ]
    assert_same_rows(collect_sorted(secret_spans(spark, str(tmp_path))), expected)


def test_edge_case_rows(spark, either_size):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "to\u212aen",
        "=",
        ": ",
        '"',
        "abc",
        "\U0001f600",
        "\n",
    ]
    fragments += [ACCESS, HEX, ACCESS[:19], HEX[:23], " "]
    fuzzed_texts = ["".join(rng.choices(fragments, k=25)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        "token=token: abcdefg",
        f"é {HEX} " * 20_000,
    ]
    rows = [*enumerate(texts), (None, HEX), (None, ACCESS), (20, texts[20]), (21, HEX)]
    actual = [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in scan_secrets(
            with_conflicting_columns(make_docs(spark, rows))
        ).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )


def test_owner_distribution_distinguishes_examples_from_live_secrets(spark):
    rows = [(n, ACCESS, f"owner{n % 5}", f"repo{n // 5}") for n in range(10)]
    rows += [(n, HEX, "owner0", f"repo{n}") for n in range(10, 40)]
    rows += [(n, "secret=made-up", f"owner{n % 5}", None) for n in range(40, 60)]
    docs = create_local_df(
        spark, rows, "doc_id bigint, text string, team string, project string"
    )
    result = find_secrets(docs, OwnershipConfig("team", "project"))
    assert set(
        collect_sorted(result, "kind", "n_owners", "n_repositories", "live")
    ) == {
        ("access", 5, 10, False),
        ("hex", 1, 30, True),
        ("assign", 5, 5, True),
    }


def test_low_confidence_matches_are_reported_only_if_owner_specific(spark):
    rows = [(n, f"see {VENDOR}", "en", f"source{n}") for n in range(10)]
    rows.append((10, f"{VENDOR}x db://me:made-up@host Bearer {'Z' * 20}", "en", None))
    actual = collect_sorted(
        find_secrets(make_docs(spark, rows)), "doc_id", "kind", "start", "end"
    )
    assert actual == [
        (10, "bearer", 70, 90),
        (10, "url", 50, 57),
        (10, "vendor", 0, 41),
    ]


def test_redaction_masks_only_live_secrets(spark, either_size):
    cases = {
        f'\ufeff\U0001f600 token = "{HEX}" é': '\ufeff\U0001f600 token = "<SECRET>" é',
        f"secret=x{HEX}x{HEX}x\ufeff and {HEX}": "secret=<SECRET>\ufeff and <SECRET>",
        f"{ACCESS} {HEX}": f"{ACCESS} <SECRET>",
        HEX: "<SECRET>",
        f"é {HEX} " * 20_000: "é <SECRET> " * 20_000,
        **{
            text: text
            for text in [*EDGE_CASE_TEXTS, *(f"{ACCESS} {n}" for n in range(10))]
        },
    }

    def make_df(texts):
        rows = [
            (n or None, text, "en", f"s{n * (n > 4)}") for n, text in enumerate(texts)
        ]
        return with_conflicting_columns(make_docs(spark, [*rows, rows[1]]))

    redacted_df = redact_secrets(make_df(cases))
    assert redacted_df.dtypes == make_df(cases).dtypes
    assert_same_rows(
        collect_sorted(redacted_df), collect_sorted(make_df(cases.values()))
    )


def test_empty_input(spark):
    docs = make_docs(spark, [])
    assert scan_secrets(docs).isEmpty() and redact_secrets(docs).isEmpty()
