"""Document quality rules and host-level filtering.

A host whose documents mostly fail the rules is a low-quality source, even if individual documents pass. Raw failure
rates are noisy for small hosts, so each rate is shrunk towards a beta prior estimated from all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.llm.arrays import sizes_to_parent_indices, to_struct_array
from areascope.llm.texts import map_texts
from areascope.llm.words import Words, dense_ids
from areascope.operators.skew import skew_join
from areascope.runtime import materialize

SYMBOL_CHARS = b"#*$%&|<>"
REPEAT_WINDOW = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Minimum and maximum prior strength, as a pseudo-count of documents, regardless of the between-host variance.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document metric thresholds. The first two reject a document; all count towards its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 5
    mean_word_length: tuple[int, int] = (3, 10)

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbols_per_100_words * n_words)
            | (100 * F.col("n_dup_lines") > self.max_dup_lines_per_100_words * n_words)
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def judge_by_host(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return one row per document with `doc_id`, the `METRIC_COLUMNS`, `base_failed`, `kept` and its `host` status.

    A document is kept unless it fails a base rule or its host is blocked. A host is blocked (`host_blocked`) when
    its smoothed failure rate `host_rate` exceeds `max_host_rate`. For web pages, pass `try_parse_url(url, 'HOST')`.

    Null and empty texts have no words and fail. Very long texts are not split and must fit in task memory.
    Documents with a null host are not pooled: they have a null `host_rate` and are evaluated individually. Duplicate
    rows and null ids count like any other row. Other columns are ignored, and empty input gives an empty result.
    """
    metrics = map_texts(
        lambda: measure_texts, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )
    host = F.col(host) if isinstance(host, str) else host
    doc_metrics = materialize(
        docs.select("doc_id", host.alias("host"), metrics.alias("measures"))
    )
    doc_metrics = doc_metrics.select("doc_id", "host", "measures.*")
    host_rates = estimate_host_failure_rates(
        doc_metrics.withColumn("failed", rules.any_failed())
    )
    with_host_rates = skew_join(
        doc_metrics, host_rates, ["host"], "left", spread_by="doc_id", size="host_docs"
    )
    is_blocked = F.coalesce(F.col("host_rate") > max_host_rate, F.lit(False))
    return with_host_rates.select(
        "doc_id",
        *METRIC_COLUMNS,
        rules.base_failed().alias("base_failed"),
        (~rules.base_failed() & ~is_blocked).alias("kept"),
        "host",
        "host_rate",
        is_blocked.alias("host_blocked"),
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Aggregate the `failed` flag by `host` into `host_docs`, `host_failures` and the posterior mean `host_rate`."""
    by_host = outcomes.filter("host IS NOT NULL").groupBy("host")
    host_stats = materialize(
        by_host.agg(
            F.count("*").alias("host_docs"), F.count_if("failed").alias("host_failures")
        )
    )
    mean, strength = fit_beta_prior(host_stats)
    return host_stats.withColumn(
        "host_rate",
        (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength),
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments and return its mean and strength (alpha + beta).

    Sampling noise explains part of the variance in observed rates. The remaining overdispersion gives the intraclass
    correlation 1 / (strength + 1) between two documents from the same host (Kleinman, 1973).
    """
    n_hosts, n_docs, n_failures, sum_sq_docs, weighted_sq_rates = host_stats.selectExpr(
        "count(*)",
        "sum(host_docs)",
        "sum(host_failures)",
        "sum(pow(host_docs, 2))",
        "sum(pow(host_failures, 2) / host_docs)",
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if not n_hosts:
        return 0.0, min_strength
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    denominator = n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
    if variance == 0 or denominator <= 0:
        return mean, min_strength
    correlation = (
        (weighted_sq_rates - n_docs * mean**2) / variance - (n_hosts - 1)
    ) / denominator
    return mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the `METRIC_COLUMNS` for each text."""
    words = Words.of(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    return to_struct_array(
        {
            "n_words": words.counts,
            "word_chars": words.totals(
                pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
            ),
            "n_symbols": np.array(
                [
                    len(text) - len(text.translate(None, SYMBOL_CHARS))
                    for text in encoded
                ],
                np.int64,
            ),
            "n_dup_lines": np.array(
                [_count_duplicate_lines(text) for text in encoded], np.int64
            ),
            "n_repeat_words": words.totals(_repeated_window_mask(words)),
        }
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words) -> np.ndarray:
    starts, counts = words.windows(REPEAT_WINDOW)
    window_ids = dense_ids(
        words.window_keys(starts, REPEAT_WINDOW, scope=sizes_to_parent_indices(counts))
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
