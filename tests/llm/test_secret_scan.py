"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import json
import random
import re
import string
from collections import Counter
from rehearsal.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples


def random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX_SECRET = random_string(0, 40, "0123456789abcdef")


def find_novel_secrets(spark, texts):
    rows = collect_dicts(
        scan_secrets(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    return [
        [
            row["text"][s["start"] : s["end"]]
            for s in row["secrets"]
            if s["kind"] == "novel"
        ]
        for row in rows
    ]


def find_known_secret_spans(text):
    keyword_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_detects_random_strings_in_sensitive_contexts_as_novel_secrets(spark):
    contexts = [
        "Authorization: Bearer {}",
        "signing_key = '{}'\nbackup = '{}'",
        "postgres://reporting:{}@db.example.com/sales",
        random_text(1, 200) + " the password is {}. " + random_text(2, 200),
        "-----BEGIN MADE-UP PRIVATE KEY-----\n{}\n-----END MADE-UP PRIVATE KEY-----",
    ]
    secrets = [random_string(n, 20 + n) for n in range(50)]
    secrets += [random_string(n, 32 + n, "0123456789ABCDEF") for n in range(50)]
    texts = [contexts[n % 5].replace("{}", secret) for n, secret in enumerate(secrets)]
    assert find_novel_secrets(spark, texts) == [[secret] for secret in secrets]


def test_keyword_context_extends_only_to_end_of_line(spark):
    keys = [random_string(n, 40) for n in range(200)]
    texts = [
        f"api_keys = {json.dumps(keys)}",
        f"{keys[0]} and the password, {random_text(1, 5000)} is {keys[1]}\n{random_text(2, 100)} {keys[2]}",
    ]
    assert find_novel_secrets(spark, texts) == [keys, [keys[1]]]


def test_private_key_with_escaped_line_breaks_is_fully_redacted(spark):
    def to_pem_json(lines, line_break):
        header, footer = (
            f"-----{marker} MADE-UP PRIVATE KEY-----" for marker in ("BEGIN", "END")
        )
        return json.dumps({"pem": line_break.join([header, *lines, footer, ""])})

    body = [*(random_string(n, 64) for n in range(25)), "Qz7w4A=="]
    line_breaks = ["\n", "\r\n"]
    docs = documents(
        spark, enumerate(to_pem_json(body, line_break) for line_break in line_breaks)
    )
    redacted_rows = sorted(
        collect_sorted_tuples(redact_secrets(docs), "doc_id", "text")
    )
    assert redacted_rows == list(
        enumerate(to_pem_json(["<redacted>"], line_break) for line_break in line_breaks)
    )


def test_ignores_identifiers_placeholders_and_strings_outside_sensitive_contexts(spark):
    texts = [
        "key = getUserAccessTokenFromRequest(request)",
        "credentials = loadDefaultServiceAccount()",
        "Authorization: Bearer replaceWithYourToken",
        "signing_key = 'aB1aB1aB1aB1aB1aB1aB1aB1aB1'",
        "def zorbulateQuux9Frobnitz(): pass\nkey = zorbulateQuux9FrobnitzAgain",
        f"the build number is {random_string(1, 30)}",
        f"the key is lost\n{random_string(2, 30)}",
    ]
    assert find_novel_secrets(spark, texts) == [[]] * len(texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    expected_redactions = {
        f'é😀 token = "{HEX_SECRET}" and {HEX_SECRET}': 'é😀 token = "<redacted>" and <redacted>',
        f"{HEX_SECRET} secret=x{HEX_SECRET}.AKIA{'Q' * 16}/z end": "<redacted> secret=<redacted> end",
        f"Bearer {random_string(3, 32)}\nbye": "Bearer <redacted>\nbye",
    }
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(expected_redactions, start=20)])
    )
    redacted_df = redact_secrets(docs, length="n_chars")
    assert redacted_df.dtypes == docs.dtypes and redacted_df.count() == docs.count()
    changed_rows = Counter(collect_sorted_tuples(redacted_df)) - Counter(
        collect_sorted_tuples(docs)
    )
    assert {(row[1], row[4]) for row in changed_rows} == {
        (text, len(text)) for text in expected_redactions.values()
    }
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").count() == 0
    assert redact_secrets(documents(spark, [])).count() == 0
