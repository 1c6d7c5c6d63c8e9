"""Detect personally identifiable information (PII) with weak supervision. All row processing runs in the JVM.

Regex patterns generate candidate spans and labeling functions vote on them (`pii_labelers`). Corpus-wide votes are
used to estimate each labeler's reliability and a probabilistic label for each span, which the span classifier is
trained on (`weak_supervision`). Texts are scanned once and never shuffled, and matched values are never stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.llm.columns import let
from areascope.llm.pii_labelers import (
    BASE_KINDS,
    LABELERS,
    NameGazetteer,
    label_candidates,
)
from areascope.llm.weak_supervision import Classifier, LabelModel, hash_features
from areascope.runtime import materialize


@dataclass(frozen=True)
class PiiResult:
    """The detected `spans` for each `doc_id`, and the estimated reliability of each labeler."""

    documents: DataFrame
    reliabilities: dict[str, float]


def find_personal_data(
    docs: DataFrame,
    min_probability: float = 0.6,
    max_examples: int = 50_000,
    names: NameGazetteer = NameGazetteer(),
) -> PiiResult:
    """Detect the PII spans in each row of `docs`, ordered by kind, then start offset.

    Each span has a `kind`, a `start` and `end` (code points, end exclusive) and the classifier's `probability`.
    Valid email addresses, IP addresses, card numbers and international phone numbers are always reported
    (`is_base`). Other kinds must score at least `min_probability`. Matches that fail validation, such as a
    checksum, are used only as training examples. Spans of different kinds may overlap. The default `names` has
    only a few dozen entries; pass given and family names that are common in the corpus's locale.

    Reliabilities are estimated on all candidates. The classifier is trained on at most `max_examples` distinct ones.

    Null or empty texts have no spans, and long texts are scanned in full. Ids may be null or duplicated, and
    duplicate rows get the same spans. Other columns are ignored. Empty input returns an empty result.
    """
    scanned = materialize(
        docs.select(
            "doc_id",
            label_candidates(F.col("text"), _extract_features, names).alias(
                "candidates"
            ),
        )
    )
    candidates = scanned.select(F.inline("candidates"))
    label_model = LabelModel.fit(candidates, len(LABELERS))
    classifier = Classifier.fit(
        candidates, label_model.probability(F.col("votes")), max_examples
    )

    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            *(candidate[name].alias(name) for name in ("kind", "start", "end")),
            candidate["kind"].isin([kind.name for kind in BASE_KINDS]).alias("is_base"),
            classifier.probability(candidate["features"]).alias("probability"),
        )

    def should_report(span: Column) -> Column:
        return span["is_base"] | (span["probability"] >= min_probability)

    valid_candidates = F.filter(
        "candidates",
        lambda candidate: candidate["votes"][LABELERS.index("validity")] >= 0,
    )
    spans = F.filter(F.transform(valid_candidates, score_candidate), should_report)
    return PiiResult(
        scanned.select("doc_id", spans.alias("spans")),
        dict(zip(LABELERS, label_model.reliabilities)),
    )


def _extract_features(span: Column, votes: Column) -> Column:
    """Replace a candidate's text with its votes and hashed features of the votes, word shape and adjacent words."""
    kind, shape = span["kind"], span["value"]
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]+", "0")):
        shape = F.regexp_replace(shape, pattern, symbol)
    word_before = F.lower(F.regexp_extract(span["before"], r"(\p{L}++)\P{L}*+$", 1))
    word_after = F.lower(F.regexp_extract(span["after"], r"\p{L}+", 0))

    def build_candidate(vote_array: Column) -> Column:
        feature_crosses = [
            F.struct(kind, value)
            for value in (vote_array, shape, word_before, word_after)
        ]
        features = hash_features(
            [
                F.array_contains(vote_array, 1),
                *(vote_array[i] for i in range(len(LABELERS))),
                *feature_crosses,
            ]
        )
        span_fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(
            *span_fields, vote_array.alias("votes"), features.alias("features")
        )

    return let(votes, build_candidate)
