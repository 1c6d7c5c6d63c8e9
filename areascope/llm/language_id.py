"""Compression-based language identification.

The model is one Zstandard raw-content dictionary per language: plain sample text that the compressor can
back-reference. The dictionary that compresses a text best determines its language. Texts are compressed in full, but
in independent chunks, so that a long text cannot back-reference itself instead of the dictionary.
"""

from functools import partial

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal
from areascope.llm.columns import pack_row, unpack_row
from areascope.llm.texts import map_texts
from areascope.operators.ranking import top_per_group
from areascope.runtime import collect_bounded

UNDETERMINED = "und"
# Caps the data that is collected and broadcast: about 130 kB per language at the default sample size.
MAX_LANGUAGES = 1000
PIECE_BYTES = 256
COMPRESSION_LEVEL = 5

_DICTIONARIES_SCHEMA = "rank int, lang string, content binary"
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def fit_dictionaries(
    labelled_docs: DataFrame, excerpts_per_language: int = 400, excerpt_chars: int = 320
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang` from a sample of at most `excerpts_per_language` texts.

    Texts are sampled by hash, and each excerpt comes from the middle of a text. Rows with a null language, or a text
    that is null or has no letters, are ignored; duplicate texts count once. Languages are ordered by descending
    frequency, so ties resolve to the most common one. Empty input gives no dictionaries.
    """
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & has_letter())
    lang_counts = valid_docs.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")
    )
    languages = sorted(
        collect_bounded(lang_counts, MAX_LANGUAGES, "languages"),
        key=lambda row: (-row.rows, row.lang),
    )
    excerpt_start = F.greatest(
        ((F.length("text") - excerpt_chars) / 2).cast("int"), F.lit(1)
    )
    excerpt = F.substring("text", excerpt_start, excerpt_chars)
    excerpts = valid_docs.select(
        F.xxhash64("text").alias("draw"), "lang", excerpt.alias("excerpt")
    )
    # Pre-filter to a coarse oversample so that shuffle size does not grow with the corpus.
    n_texts = nested_literal(
        {row.lang: row.texts for row in languages}, "map<string, bigint>"
    )[F.col("lang")]
    candidates = excerpts.filter(
        F.pmod("draw", n_texts) < 20 * excerpts_per_language
    ).distinct()
    samples = {row.lang: [] for row in languages}
    for _, language, text in sorted(
        top_per_group(candidates, ["lang"], ["draw"], excerpts_per_language).collect()
    ):
        samples[language].append(_normalize_text(text))
    return {language: b"".join(texts) for language, texts in samples.items()}


def save_dictionaries(
    spark: SparkSession, dictionaries: dict[str, bytes], path: str
) -> None:
    """Write a model to a new Parquet table so that it can be applied to unlabelled corpora."""
    rows = [(rank, *entry) for rank, entry in enumerate(dictionaries.items())]
    spark.createDataFrame(rows, _DICTIONARIES_SCHEMA).coalesce(1).write.parquet(path)


def load_dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    """Load a model written by `save_dictionaries`."""
    rows = collect_bounded(
        spark.read.schema(_DICTIONARIES_SCHEMA).parquet(path),
        MAX_LANGUAGES,
        "languages",
    )
    return {row.lang: bytes(row.content) for row in sorted(rows)}


def has_letter() -> Column:
    """Return whether `text` contains a Unicode letter, which is required to identify a language."""
    return F.col("text").rlike(r"\p{L}")


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Annotate `docs` with `lang_pred`, the language whose dictionary compresses the text to the fewest bytes.

    `score` is the margin, from 0 to 1: the fraction of bytes saved relative to the second-best dictionary, or to no
    dictionary if there is only one. Texts scoring below `min_margin` are marked `rejected` but keep their prediction.

    Texts that are null or have no letters are labelled `und` with score 0 and rejected, as are all texts if there
    are no dictionaries. Long texts are not truncated. Only the text is read, so ids may be null or duplicated. Other
    columns pass through unless they collide with an output column, and empty input gives an empty result.
    """
    classifier_factory = partial(
        _LanguageClassifier, docs.sparkSession.sparkContext.broadcast(dictionaries)
    )
    predictions = docs.select(
        pack_row(),
        map_texts(classifier_factory, "lang_pred string, score double").alias("guess"),
    )
    language = F.col("guess.lang_pred")
    score = F.col("guess.score")
    is_rejected = (score < min_margin) | (language == UNDETERMINED)
    return unpack_row(
        predictions, {"lang_pred": language, "score": score, "rejected": is_rejected}
    )


def keep_identified(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Drop the rows of `docs` that `identify_language` rejects, leaving the rest unchanged."""
    predictions = identify_language(
        docs.select(pack_row(), "text"), dictionaries, min_margin
    )
    return predictions.filter("NOT rejected").select("row.*")


class _LanguageClassifier:
    def __init__(self, dictionaries: Broadcast):
        self._languages = list(dictionaries.value)
        self._compressors = [
            _create_compressor(content) for content in dictionaries.value.values()
        ]
        if len(self._languages) == 1:
            self._compressors.append(_create_compressor(b""))

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._classify(text) for text in texts.to_pylist()], _PREDICTION_TYPE
        )

    def _classify(self, text: str) -> tuple[str, float]:
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        normalized = _normalize_text(text)
        chunks = [
            normalized[start : start + PIECE_BYTES]
            for start in range(0, len(normalized), PIECE_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        ]
        best_idx = sizes.index(min(sizes[: len(self._languages)]))
        best_size = sizes.pop(best_idx)
        return self._languages[best_idx], max(1 - best_size / min(sizes), 0.0)


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_content_size=False, write_dict_id=False
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase the words and surround them with single spaces.

    ASCII digits and punctuation are dropped because they carry no language signal.
    """
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )
