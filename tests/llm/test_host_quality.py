import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from areascope.llm import queries
from areascope.llm.host_quality import METRIC_COLUMNS, fit_beta_prior, judge_by_host
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import rows, stored


def test_metrics_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "b", "é#", "<>", " ", " ", "\n", "\t", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "a b c", "a b c", "a a a a", generate_text(0, 300_000)]
    result = rows(
        judge_by_host(make_documents_df(spark, texts)), "doc_id", *METRIC_COLUMNS
    )
    assert result == [
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_quality_matches_brute_force_on_stored_documents(spark, medium_dir):
    expected = []
    for doc_id, text in rows(stored(medium_dir, "documents"), "doc_id", "text"):
        metrics = compute_quality_metrics(text)
        failed = metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0]
        expected.append((doc_id, *metrics, failed, not failed))
    assert (
        rows(
            queries.document_quality(spark, medium_dir),
            "doc_id",
            *METRIC_COLUMNS,
            "base_failed",
            "kept",
        )
        == expected
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join(
            [f"word{i}" for i in range(n_distinct)] + ["again"] * n_repeated
        )

    scored_df = judge_by_host(
        make_documents_df(
            spark,
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)],
        )
    )
    assert rows(scored_df, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_drops_high_failure_rate_host_unless_sample_is_small(spark):
    host_counts = {f"good{i}": (40, 2 + i % 4) for i in range(30)} | {
        "bad": (40, 34),
        "small": (3, 2),
    }
    host_counts[None] = 40, 34
    sources = [host for host, (count, _) in host_counts.items() for _ in range(count)]
    texts = [
        generate_text(i, 5 if i < failures else 80)
        for count, failures in host_counts.values()
        for i in range(count)
    ]
    scored_df = judge_by_host(make_documents_df(spark, texts, source=sources))
    kept_counts = dict(rows(scored_df.groupBy("host").agg(F.count_if("kept"))))
    assert (
        kept_counts["bad"],
        kept_counts["small"],
        kept_counts["good0"],
        kept_counts[None],
    ) == (0, 1, 38, 6)
    rates = dict(rows(scored_df, "host", "host_rate"))
    assert (
        2 / 40 < rates["good0"] < rates["small"] < 0.5 < rates["bad"] < 34 / 40
        and rates[None] is None
    )


def expected_host_verdicts(
    docs: list[tuple[str, str | None]],
) -> list[tuple[float | None, bool]]:
    """Return the smoothed host failure rate and whether the document is kept, for each (text, host) pair."""
    base_failed, flags_by_host = [], defaultdict(list)
    for text, host in docs:
        words, chars, symbols, lines, repeats = compute_quality_metrics(text)
        base_failed.append(words < 50 or 2 * repeats > words)
        is_anomalous = (
            10 * symbols > words or 20 * lines > words or not 3 <= chars / words <= 10
        )
        flags_by_host[host].append(base_failed[-1] or is_anomalous)
    samples = [flags for host, flags in flags_by_host.items() if host]
    total = sum(map(len, samples))
    dof = len(samples) - 1
    mean = sum(map(sum, samples)) / total
    chi_squared = sum(
        len(flags) * (sum(flags) / len(flags) - mean) ** 2 for flags in samples
    ) / (mean * (1 - mean))
    correlation = (chi_squared - dof) / (
        sum(len(flags) * (1 - len(flags) / total) for flags in samples) - dof
    )
    strength = max(1 / correlation - 1, 2)
    rates = {
        host: (sum(flags) + mean * strength) / (len(flags) + strength)
        for host, flags in flags_by_host.items()
        if host
    }
    return [
        (rates.get(host), not failed and rates.get(host, 0) <= 0.5)
        for (_, host), failed in zip(docs, base_failed)
    ]


@pytest.mark.parametrize("strength", [1, 9])
def test_verdicts_match_reference_implementation(spark, strength):
    rng, docs = random.Random(2), []
    low_quality_texts = [
        generate_text(0, 9),
        "ab cd ef " * 30,
        *(
            generate_text(1, 60) + noise
            for noise in (" #" * 9, "\nline" * 6, "x" * 400)
        ),
    ]
    for host in [*(f"host{i}" for i in range(40)), None]:
        rate, count = rng.betavariate(0.4 * strength, 0.6 * strength), rng.randint(
            1, 30
        )
        docs += [
            (
                (
                    rng.choice(low_quality_texts)
                    if rng.random() < rate
                    else generate_text(i, 70)
                ),
                host,
            )
            for i in range(count)
        ]
    texts, hosts = zip(*docs)
    actual = [
        row[1:]
        for row in rows(
            judge_by_host(make_documents_df(spark, texts, source=hosts)),
            "doc_id",
            "host_rate",
            "kept",
        )
    ]
    assert actual == [
        (pytest.approx(rate), kept) for rate, kept in expected_host_verdicts(docs)
    ]
    assert {rate > 0.5 for rate, _ in actual if rate} == {True, False}


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randint(5, 200) for _ in range(4000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(3, 12))) for size in sizes
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(host_counts, "host_docs bigint, host_failures bigint")
    )
    assert prior == pytest.approx((0.2, 15), rel=0.1)
