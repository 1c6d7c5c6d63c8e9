"""Detect credentials and classify them as live or example by owner count. Runs entirely in the JVM.

A tutorial key appears under many unrelated owners, whereas a leaked key is confined to one owner, regardless of how
many of that owner's repositories contain it. Candidate values are only ever stored or shuffled as hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.llm.columns import kind_rank, let, regex_spans
from areascope.operators.skew import skew_join
from areascope.runtime import materialize


@dataclass(frozen=True)
class Detector:
    """A regex detection rule. Capture group `group` is the secret, which needs at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Matches from these detectors are always reported.
BASE_DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
# Matches from these detectors are reported only if classified as live. The token prefixes are from well-known services.
EXTENDED_DETECTORS = (
    Detector(
        "service",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_)[\w-]{20,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", r"Bearer\x20++([\w.~+/=-]{20,})", 1),
    Detector("url", r"://[^\s:/@]++:([^\s/@]{8,}+)@", 1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----([\s\w+/=]{40,}+)-----END [A-Z ]++-----",
        1,
    ),
    Detector(
        "random",
        r"(?<![\w+/-])(?=[\w+/-]{32})(?=[\w+/-]*?[0-9])(?=(?:[\w+/-]*?[a-z][A-Z]){3}+)[\w+/-]++=*",
    ),
)
KINDS = [detector.kind for detector in BASE_DETECTORS + EXTENDED_DETECTORS]

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|12345678|abcdefgh"
_MIN_DISTINCT_CHARS = 8


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = 2,
    max_repositories: int = 100,
) -> DataFrame:
    """Return `doc_id` and `secrets` for each row of `docs`, with secrets sorted by start, then in `KINDS` order.

    Each secret has a `kind`, a `start` and `end` (code points, end exclusive), counts of the distinct `owners` and
    `repositories` in the corpus that contain the same value, and a `verdict`: 'example' if either count exceeds its
    limit, otherwise 'live' if the value looks generated, otherwise 'unlikely'. Matches from the base detectors
    (`is_base`) are reported regardless of verdict; other matches are reported only if live.

    Null or empty texts have no secrets, and long texts are not truncated. Null counts as a single owner, or as a
    single repository within an owner. Duplicate rows each get a result but do not increase the owner or repository
    counts. Other columns are ignored, and empty input produces empty output.
    """
    ownership_cols = F.xxhash64(owner).alias("owner"), F.xxhash64(repository).alias(
        "repository"
    )
    matches = F.flatten(
        F.array_compact(
            F.array(*map(_extract_candidates, BASE_DETECTORS + EXTENDED_DETECTORS))
        )
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    scanned = materialize(
        docs.select(row_id, "doc_id", *ownership_cols, matches.alias("candidates"))
    )
    candidates = scanned.select("row_id", "owner", "repository", F.inline("candidates"))

    with_counts = skew_join(
        candidates,
        materialize(count_secret_occurrences(candidates)),
        ["digest"],
        spread_by="row_id",
        size="finds",
    )
    exceeds_limits = (F.col("owners") > max_owners) | (
        F.col("repositories") > max_repositories
    )
    verdict = (
        F.when(exceeds_limits, "example")
        .when(F.col("looks_generated"), "live")
        .otherwise("unlikely")
    )
    reported = with_counts.withColumn("verdict", verdict).filter(
        "is_base OR verdict = 'live'"
    )
    fields = "kind", "start", "end", "is_base", "verdict", "owners", "repositories"
    sort_entry = F.struct(
        "start", kind_rank(F.col("kind"), KINDS), F.struct(*fields).alias("secret")
    )
    secrets_by_row = reported.groupBy("row_id").agg(
        F.sort_array(F.collect_list(sort_entry))["secret"].alias("secrets")
    )
    docs_with_secrets = scanned.select("row_id", "doc_id").join(
        secrets_by_row, "row_id", "left"
    )
    return docs_with_secrets.select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def count_secret_occurrences(candidates: DataFrame) -> DataFrame:
    """Count the occurrences (`finds`), distinct `owners` and distinct `repositories` of each `digest`.

    Each stage drops one grouping key and is partially aggregated before its shuffle, so hot keys do not cause skew.
    """
    by_repository = candidates.groupBy("digest", "owner", "repository").agg(
        F.count("*").alias("finds")
    )
    occurrence_count = F.sum("finds").alias("finds")
    by_owner = by_repository.groupBy("digest", "owner").agg(
        occurrence_count, F.count("*").alias("repositories")
    )
    distinct_counts = F.count("*").alias("owners"), F.sum("repositories").alias(
        "repositories"
    )
    return by_owner.groupBy("digest").agg(occurrence_count, *distinct_counts)


def _extract_candidates(detector: Detector) -> Column:
    def extract_secret(span: Column) -> Column:
        return (
            F.regexp_extract(span["value"], detector.pattern, detector.group)
            if detector.group
            else span["value"]
        )

    def make_candidate_builder(span: Column) -> Callable[[Column], Column]:
        return lambda secret: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            F.lit(detector in BASE_DETECTORS).alias("is_base"),
            F.unhex(F.sha2(secret, 256)).alias("digest"),
            _looks_generated(secret).alias("looks_generated"),
        )

    spans = regex_spans(F.col("text"), detector.kind, detector.pattern)
    valid_spans = F.filter(
        spans, lambda span: F.length(extract_secret(span)) >= detector.min_length
    )
    return F.transform(
        valid_spans,
        lambda span: let(extract_secret(span), make_candidate_builder(span)),
    )


def _looks_generated(secret: Column) -> Column:
    has_min_distinct_chars = (
        F.size(F.array_distinct(F.split(secret, ""))) >= _MIN_DISTINCT_CHARS
    )
    return (
        secret.rlike("[A-Za-z]")
        & secret.rlike("[0-9]")
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & has_min_distinct_chars
    )
