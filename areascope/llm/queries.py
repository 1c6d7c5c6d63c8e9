"""Queries that run each corpus operator on the stored tables and return compact results for comparing runs.

The data directory contains `documents` (doc_id, text, lang, source), `benchmark` (item_id, text), `conversations`
(conv_id, turn, role, text) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.llm.chat_format import audit_chats, format_chats
from areascope.llm.decontamination import find_contamination
from areascope.llm.host_quality import judge_by_host
from areascope.llm.jaccard_join import similar_groups
from areascope.llm.language_id import fit_dictionaries, identify_language
from areascope.llm.mixing import Mixture, mix_ledger
from areascope.llm.periodic_runs import find_runs
from areascope.llm.pii import find_personal_data
from areascope.llm.pii_labelers import BASE_KINDS
from areascope.llm.secret_scan import BASE_DETECTORS, scan_secrets
from areascope.llm.suffix_dedup import remove_repeats
from areascope.llm.token_alignment import align_tokens, score_links
from areascope.llm.token_store import checksum_tokens, write_tokens
from areascope.llm.tokenizing import tokenizer_file
from areascope.llm.warc import read_warc, write_warc
from areascope.runtime import new_scratch_path
from areascope.sources.tables import Tables

MIXTURE = Mixture(weights=(3, 1, 2), budget=1.5, max_repeats=2)
TOKENIZER, END_ID = "word_bpe_49k.json", 2
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document- and source-level filters."""
    return judge_by_host(_read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those detected by the base rules."""
    pii_spans = find_personal_data(_read_documents(spark, data_dir)).documents
    return pii_spans.select(
        "doc_id",
        *_span_report_columns(F.col("spans"), [kind.name for kind in BASE_KINDS]),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets, base detector counts and digest, and the spans classified as live or example."""

    def filter_by_verdict(verdict: str) -> Column:
        return F.filter("secrets", lambda secret: secret["verdict"] == verdict)

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *_span_report_columns(
            F.col("secrets"), [detector.kind for detector in BASE_DETECTORS]
        ),
        _format_spans(filter_by_verdict("live")).alias("live_spans"),
        _format_spans(filter_by_verdict("example")).alias("example_spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate spans of at least 400 bytes, their total size, and the remaining text.

    `n_passage_words` counts the words in repeated passages of more than 50 words, regardless of byte length.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    return remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        min_bytes=400,
        passage_words=51,
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        sum_span_lengths("removed").alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        sum_span_lengths("passages").alias("n_passage_words"),
        "kept_text",
        "removed",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates, linking documents whose four-word shingles have a Jaccard index of at least 0.85."""
    return similar_groups(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, the items it matches, and a contamination flag."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs, Tables(spark, data_dir).read_as_stored("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many times each document is sampled under `MIXTURE`, along with its source's target size."""
    return mix_ledger(_read_documents(spark, data_dir), MIXTURE)


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and return each document's location and token id checksum."""
    return write_and_verify_tokens(_read_documents(spark, data_dir), output_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% `held_out` split from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = _read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    return identify_language(
        docs.drop("lang"), fit_dictionaries(docs.filter("NOT held_out"))
    ).drop("text")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back and return each page's record."""
    output_path = output_dir or new_scratch_path(spark)
    write_warc(Tables(spark, data_dir).read_as_stored("pages"), output_path)
    return read_warc(spark, output_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across `ALIGNED_TOKENIZERS` and score the links by corpus frequency."""
    paths = map(tokenizer_file, ALIGNED_TOKENIZERS)
    aligned = align_tokens(
        _read_documents(spark, data_dir), *paths, outputs=["groups", "id_pairs"]
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def looping_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periodic runs in each document. See `report_runs`."""
    return report_runs(_read_documents(spark, data_dir))


def report_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and the collapsed text."""

    def sort_key(run: Column) -> Column:
        return F.struct((-run["length"]).alias("shortness"), run.alias("run"))

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    docs_with_runs = find_runs(docs.select("doc_id", "text"), min_words=12)
    return docs_with_runs.withColumn(
        "longest", F.array_min(F.transform("runs", sort_key))["run"]
    ).select(
        "doc_id",
        _count("runs").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def format_and_verify_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and return a round-trip audit of each."""
    return audit_chats(format_chats(turns))


def write_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write a token store (to shared scratch space by default), then read back each `start`, size and checksum."""
    output_path = output_dir or new_scratch_path(docs.sparkSession)
    write_tokens(docs, output_path, tokenizer_file(TOKENIZER), END_ID)
    return checksum_tokens(docs.sparkSession, output_path)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_as_stored("documents")


def _span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return _count(F.filter(spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    base_spans = F.filter(spans, lambda span: span["is_base"])
    return [
        *map(count_spans, base_kinds),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _count(array: Column | str) -> Column:
    return F.size(array).cast("bigint")
