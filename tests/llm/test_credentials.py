"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, read_sample_column
from tests.support import rows
from touchline.llm import queries
from touchline.llm.credentials import redact, scan_secrets

BASE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def brute_force(doc_id, text):
    matches = sorted(
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            BASE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for _, _, span in matches)
    return (
        doc_id,
        *(spans.count(kind) for kind in BASE_DETECTORS),
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )


def test_spans_match_regex_reference(spark, output):
    fragments = ["Token", "API_KEY", "paſſwd", "toKen", "secret=", "=", ": ", " ", '"']
    fragments += ["AKIA", "0123456789", "abcdef", "😀", "\n"]
    rng = random.Random(10)
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        "AKIA" + "7" * 15,
        "AKIA" + "7" * 24,
        "é token=abcdef " * 5000,
    ]
    texts += read_sample_column("documents", "text")
    make_corpus(texts, source=["a"] * len(texts)).write.parquet(
        f"{output}/documents.parquet"
    )
    actual = rows(
        queries.secret_report(spark, output),
        "doc_id n_assign n_access n_hex base_sha256 spans",
    )
    assert actual == [
        brute_force(doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_owner_count_distinguishes_examples_from_live_credentials():
    example_token = "ghp_" + "Zq8Xw2Lm5Tn7Vb3Kc9Rd1Hf"
    live_token = "ghp_" + "Pj4Gs6Yu0Ae8Wi2Oo5Nx7Mz"
    files = [
        *(
            (f"token={example_token}", owner, "docs")
            for owner in ("ann", "bo", None, None)
        ),
        *(
            (f"use {live_token}", "cy", repository)
            for repository in ("app", "app", "fork", "site")
        ),
        ("password=aaaaaaaa", "cy", "app"),
        ("secret: my-example-9f3k", "cy", "app"),
        ("db://root:u7Hq2zLp@host", "cy", None),
        (
            "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
            "cy",
            "app",
        ),
    ]
    texts, owners, repositories = map(list, zip(*files))
    secrets_df = scan_secrets(
        make_corpus(texts, kind=owners, owner=repositories),
        repository="owner",
        owner="kind",
    )
    assert rows(secrets_df, "doc_id kind repositories owners verdict") == [
        *((doc_id, "assign", 3, 3, "example") for doc_id in range(4)),
        *((doc_id, "provider", 3, 1, "live") for doc_id in range(4, 8)),
        (8, "assign", 1, 1, "weak"),
        (9, "assign", 1, 1, "example"),
        (10, "url_password", 1, 1, "live"),
        (11, "private_key", 1, 1, "live"),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data():
    texts = [f"é😀 token={'ab12' * 8} and AKIA{'Q7' * 8}", "nothing here", None]
    docs = make_corpus(
        texts, n_chars=[0, None, 5], spans=[1, 2, 3], row=["a", "b", "c"]
    )
    assert rows(redact(docs, scan_secrets(docs, "doc_id", "row"), "#")) == [
        (0, "é😀 # and #", 10, 1, "a"),
        (1, "nothing here", None, 2, "b"),
        (2, None, 5, 3, "c"),
    ]


def test_redacts_long_secrets_without_rescanning_partial_matches():
    def random_string(length):
        return "".join(
            random.Random(length).choices("GHJKLMNPQRSTUVWYZ23456789", k=length)
        )

    token = f"eyJhb{random_string(2000)}.{random_string(40)}.{random_string(43)}"
    partial_matches = "eyJhb" * 400_000 + " " + "://a:" * 400_000
    texts = [
        f"id_{token} end",
        f"db://{random_string(200)}:{random_string(300)}@host",
        f"{partial_matches} {token}",
        "eyJhbGciOi.a.b",
    ]
    docs = make_corpus(texts, owner=["ann"] * 4)
    secrets_df = scan_secrets(docs, "doc_id", "owner")
    assert rows(secrets_df, "doc_id kind") == [
        (0, "jwt"),
        (1, "url_password"),
        (2, "jwt"),
    ]
    redacted = [text for _, text, _ in rows(redact(docs, secrets_df, "#"))]
    assert redacted == ["id_# end", "db#host", f"{partial_matches} #", texts[3]]
