"""Tests for PII detection. All names, addresses and numbers here are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from areascope.llm import queries
from areascope.llm.pii import find_personal_data
from areascope.llm.pii_labelers import NameGazetteer
from areascope.llm.weak_supervision import Classifier, LabelModel, hash_features
from tests.llm.brute_force import PII_RULES, summarize_base_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    sha256,
    write_corpus,
    make_documents_table,
)
from tests.support import rows, stored

COLUMNS = "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"


def test_base_spans_match_brute_force_on_fuzzed_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "@",
        "_d",
        ".",
        ".",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
        " ",
        "-",
        "+4",
        "(12) 345",
        "😀",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "4111111111111112", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.256.4.5.6.7",
        "+1234567",
        "+12345678",
        "+1234567890123456",
    ]
    result = queries.personal_data(
        spark, write_corpus(tmp_path, make_documents_table(texts))
    )
    assert rows(result, *COLUMNS) == [
        (i, *summarize_base_spans(text, PII_RULES, False))
        for i, text in enumerate(texts)
    ]


def test_handles_long_runs_and_many_matches(spark, tmp_path):
    repeated_ips = "1.2.3.4, 12; " * 5000
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "x@y" + ".z" * 100_000,
        repeated_ips,
    ]
    result = rows(
        queries.personal_data(
            spark, write_corpus(tmp_path, make_documents_table(texts))
        ),
        *COLUMNS,
    )
    assert [row[1:5] for row in result[:4]] == [(0, 0, 0, 0)] * 3 + [(1, 0, 0, 0)]
    assert result[4][1:] == summarize_base_spans(repeated_ips, PII_RULES, False)


def test_classifier_detects_pii_and_ignores_hard_negatives(spark):
    pii_examples = [
        ("dear Mr ", "Quorin Velt", "name"),
        ("we met ", "Maria Vontrel", "name"),
        ("Dear ", "Anna Schmidt", "name"),
        ("Patient: ", "John Michael Smith", "name"),
        ("and ", "Sarah O'Connor", "name"),
        ("Name: ", "JOHN SMITH", "name"),
        ("Yesterday ", "Jean-Luc van der Velt", "name"),
        ("Later Patient ", "Quorin B. McVelt", "name"),
        ("please call ", "(415) 555-0134", "local_phone"),
        ("SSN: ", "219-09-9999", "national_id"),
        ("pay to ", "GB82 WEST 1234 5698 7654 32", "iban"),
        ("born on ", "12.03.1984", "birth_date"),
        ("lives at ", "12 Quorin Street", "address"),
    ]
    hard_negatives = [
        "the Apache License",
        "order 123 456 7890",
        "on 2020-01-05",
        "PROVIDED AS IS",
    ]
    hard_negatives += ["4111 1111 1111 1112", "GB00 WEST 1234 5698 7654 32"]
    hard_negatives += [f"and {generate_text(i, 2).title()}" for i in range(200)]
    snippets = [
        f"{prefix}{value}" for prefix, value, _ in pii_examples
    ] * 3 + hard_negatives
    texts = [
        f"{generate_text(i, 20)} {text} {generate_text(-i, 20)}"
        for i, text in enumerate(snippets)
    ]
    spans = find_personal_data(make_documents_df(spark, texts)).documents.select(
        "doc_id", F.inline("spans")
    )
    actual = [
        (i, texts[i][start:end], kind)
        for i, start, end, kind in rows(spans, "doc_id", "start", "end", "kind")
    ]
    assert actual == [
        (i, value, kind) for i, (_, value, kind) in enumerate(pii_examples * 3)
    ]


def test_name_detection_uses_custom_gazetteer(spark):
    gazetteer = NameGazetteer(
        given=["Quorin", *(f"Given{i}" for i in range(3000))], family=["vontrel"]
    )
    snippets = [
        "met Quorin Abt",
        "met YSOLDE VONTREL",
        "met Anna Schmidt",
        "Dear Quorin Ulm",
    ] * 3
    texts = [
        f"so {text} and"
        for text in snippets + [generate_text(i, 2).title() for i in range(200)]
    ]
    spans = find_personal_data(
        make_documents_df(spark, texts), names=gazetteer
    ).documents.select("doc_id", F.inline("spans"))
    detected_names = {
        texts[doc_id][start:end]
        for doc_id, start, end in rows(spans, "doc_id", "start", "end")
    }
    assert detected_names == {"Quorin Abt", "YSOLDE VONTREL", "Quorin Ulm"}


def test_learns_reliabilities_and_classifier_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], 6000)
    votes = true_labels[:, None] * np.where(
        rng.random((6000, 4)) < reliabilities, 1, -1
    )
    votes *= rng.random((6000, 4)) < 0.7
    feature_values = 2 * rng.integers(20, size=6000) + (true_labels > 0)
    train_df = spark.createDataFrame(
        zip(votes.tolist(), feature_values.tolist()), "votes array<int>, hint int"
    )
    train_df = train_df.withColumn("features", hash_features([F.col("hint")]))
    label_model = LabelModel.fit(train_df, 4)
    assert label_model.reliabilities == pytest.approx(reliabilities, abs=0.03)
    classifier = Classifier.fit(
        train_df, label_model.probability(F.col("votes")), max_examples=1000
    )
    predictions = train_df.select(
        "hint", classifier.probability(F.col("features")) > 0.5
    ).distinct()
    assert rows(predictions) == [(value, value % 2 == 1) for value in range(40)]


def test_base_spans_match_brute_force_on_stored_documents(spark, medium_dir):
    result = queries.personal_data(spark, medium_dir).toArrow()
    docs = rows(stored(medium_dir, "documents"), "doc_id", "text")
    assert rows(result, *COLUMNS) == [
        (doc_id, *summarize_base_spans(text, PII_RULES, False)) for doc_id, text in docs
    ]
    assert sum(
        sha256(spans) != base_hash
        for spans, base_hash in rows(result, "spans", "base_sha256")
    ) <= 0.005 * len(docs)
