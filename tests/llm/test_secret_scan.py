"""Tests for secret scanning. All credentials here are synthetic."""

import random
import re

from pyspark.sql import functions as F

from areascope.llm import queries
from areascope.llm.secret_scan import scan_secrets
from areascope.operators import skew
from tests.llm.brute_force import SECRET_RULES, summarize_base_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sha256,
    write_corpus,
    make_documents_table,
)
from tests.support import rows, stored

COLUMNS = "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"


def generate_fake_secret(seed: str, length: int = 24) -> str:
    return "".join(random.Random(seed).choices("ghjkmnpqrstuvw23456789", k=length))


def scan_and_explode_secrets(docs, **scan_options):
    return scan_secrets(docs, **scan_options).select("doc_id", F.inline("secrets"))


def test_base_spans_match_brute_force_on_fuzzed_and_long_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["token", "API_KEY", "apikey", "Passwd", "ſecret", "=", ":", " ", '"']
    fragments += ["AKIA", "A1B2C3D", "0123abcd", "f", "😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghijklmnop",
        "a" * 300_000,
        "aB3" * 100_000,
        "eyJ-" * 50_000,
    ]
    texts.append("0123456789abcdef " * 5000)
    result = queries.leaked_secrets(
        spark, write_corpus(tmp_path, make_documents_table(texts))
    )
    assert rows(result, *COLUMNS) == [
        (i, *summarize_base_spans(text, SECRET_RULES, True))
        for i, text in enumerate(texts)
    ]


def test_owner_count_distinguishes_examples_from_live_secrets(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 4)
    docs = [
        (f"token = {generate_fake_secret('tutorial')}", f"owner{i}") for i in range(12)
    ]
    docs += [(f"password: '{generate_fake_secret('own')}'", "owner0")] * 9 + [
        ("secret=your_secret_here_1", None)
    ]
    texts, owners = zip(*docs)
    verdicts = rows(
        scan_and_explode_secrets(make_documents_df(spark, texts, source=owners)),
        "doc_id",
        "verdict",
        "owners",
        "repositories",
    )
    assert [row[1:] for row in verdicts] == [("example", 12, 12)] * 12 + [
        ("live", 1, 9)
    ] * 9 + [("unlikely", 1, 1)]


def test_verdicts_match_reference_implementation(spark):
    rng = random.Random(1)
    values = [generate_fake_secret(str(i), 16) for i in range(60)] + [
        "z1" * 8,
        "only-letters-here",
        "my-example-key-123",
    ]
    texts = [
        " ".join(f"token={value}" for value in rng.choices(values, k=i % 3))
        for i in range(200)
    ]
    owners = rng.choices(["big", "mid", "small", None], [9, 3, 1, 1], k=len(texts))
    matches = [
        (i, match)
        for i, text in enumerate(texts)
        for match in re.finditer(SECRET_RULES["assign"][0], text)
    ]
    expected = []
    for doc_id, match in matches:
        matching_doc_ids = {i for i, other in matches if other[2] == match[2]}
        n_owners = len({owners[i] for i in matching_doc_ids})
        looks_random = (
            len(set(match[2])) >= 8
            and any(map(str.isdigit, match[2]))
            and "example" not in match[2]
        )
        verdict = (
            "example"
            if n_owners > 2 or len(matching_doc_ids) > 4
            else "live" if looks_random else "unlikely"
        )
        expected.append(
            (doc_id, match.start(), verdict, n_owners, len(matching_doc_ids))
        )
    secrets_df = scan_and_explode_secrets(
        make_documents_df(spark, texts, source=owners), max_repositories=4
    )
    assert (
        rows(secrets_df, "doc_id", "start", "verdict", "owners", "repositories")
        == expected
    )
    assert {row[2] for row in expected} == {"example", "live", "unlikely"}


def test_duplicate_rows_do_not_inflate_repository_count(spark):
    docs = make_documents_df(
        spark,
        [f"token={generate_fake_secret('own')}"] * 4,
        doc_id=[1, 1, None, None],
        source=[None] * 4,
    )
    assert (
        rows(scan_and_explode_secrets(docs), "doc_id", "owners", "repositories")
        == [(1, 1, 2)] * 2 + [(None, 1, 2)] * 2
    )
    assert set(rows(scan_and_explode_secrets(docs, max_repositories=1), "verdict")) == {
        ("example",)
    }


def test_extended_detectors_report_only_likely_live_secrets(spark):
    live_secrets = {
        "service": f"ghp_{generate_fake_secret('a')}",
        "jwt": f"eyJ{generate_fake_secret('b')}.{generate_fake_secret('c')}.{generate_fake_secret('d')}",
        "bearer": f"Bearer {generate_fake_secret('e')}",
        "url": f"://admin:{generate_fake_secret('f')}@",
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{generate_fake_secret('g', 64)}\n-----END RSA PRIVATE KEY-----",
        "random": f"aQbRcS{generate_fake_secret('h', 30)}",
    }
    texts = (
        [f"see {value} here" for value in live_secrets.values()]
        + [f"ghp_{generate_fake_secret('copied')}"] * 3
        + ["ghp_" + "x" * 30]
    )
    secrets_df = scan_and_explode_secrets(
        make_documents_df(spark, texts, source=list(map(str, range(len(texts)))))
    )
    spans = rows(secrets_df, "doc_id", "kind", "start", "end")
    assert [
        (kind, texts[doc_id][start:end]) for doc_id, kind, start, end in spans
    ] == list(live_secrets.items())


def test_base_spans_match_brute_force_on_stored_documents(spark, medium_dir):
    result = queries.leaked_secrets(spark, medium_dir).toArrow()
    docs = rows(stored(medium_dir, "documents"), "doc_id", "text")
    assert rows(result, *COLUMNS) == [
        (doc_id, *summarize_base_spans(text, SECRET_RULES, True))
        for doc_id, text in docs
    ]
    assert all(
        sha256(spans) == base_hash
        for spans, base_hash in rows(result, "spans", "base_sha256")
    )
