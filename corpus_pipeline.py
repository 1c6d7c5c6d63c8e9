"""Convert raw documents into token files for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage reads the previous stage's output. All but the last return their rows unmodified and pass through extra
columns, regardless of name. Every stage reads very long texts without truncation and returns an empty table for
empty input.
"""

import argparse
import hashlib
import warnings
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from areascope.llm.decontamination import remove_contaminated
from areascope.llm.jaccard_join import drop_near_duplicates
from areascope.llm.language_id import (
    fit_dictionaries,
    has_letter,
    keep_identified,
    load_dictionaries,
)
from areascope.llm.mixing import Mixture, mix_sources
from areascope.llm.queries import END_ID, MIXTURE, TOKENIZER
from areascope.llm.token_store import checksum_tokens, write_tokens
from areascope.llm.tokenizing import tokenizer_file
from areascope.runtime import new_scratch_path
from areascope.session import build_session
from areascope.sinks.versioned import Output
from areascope.sources.tables import InputError, Tables

_NO_MODEL_MESSAGE = (
    "No text has a `lang` to learn from, and no saved `dictionaries` are given"
)


@dataclass(frozen=True)
class Settings:
    """Configuration for the pipeline stages.

    `dictionaries` is the path to a saved language model; if unset, one is fitted on the corpus. `tokenizer`
    is the path to a tokenizer file and defaults to `TOKENIZER` in TOKENIZER_DIR.
    """

    dictionaries: str | None = None
    min_margin: float = 0.01
    shingle_words: int = 5
    threshold: float = 0.8
    window: int = 13
    min_percent: int = 5
    mixture: Mixture = MIXTURE
    tokenizer: str | None = None
    end_id: int = END_ID

    @property
    def tokenizer_path(self) -> str:
        return self.tokenizer or tokenizer_file(TOKENIZER)


def identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Drop documents whose language cannot be identified, including texts that are null, empty or have no letters.

    Rows with a null `lang` are excluded from fitting but still classified. A tie between two languages counts as
    unidentified. Ids are ignored, and duplicate rows get the same result. Without labels or saved dictionaries
    there is no model: this stage warns and keeps every text containing a letter, while `run` fails at startup.
    """
    dictionaries = (
        load_dictionaries(spark, settings.dictionaries)
        if settings.dictionaries
        else fit_dictionaries(docs)
    )
    if (
        not dictionaries
        and not (docs_with_letters := docs.filter(has_letter())).isEmpty()
    ):
        warnings.warn(
            f"{_NO_MODEL_MESSAGE}, so no document is dropped for its language.",
            stacklevel=2,
        )
        return docs_with_letters
    return keep_identified(docs, dictionaries, settings.min_margin)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Keep the lowest id per connected component of near duplicates (default: 5-word shingles, 80% similarity).

    Among duplicate rows or rows that share an id, the one with the longest text is kept. Texts that are null or
    have no words never match as duplicates, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs, settings.shingle_words, settings.threshold)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Drop documents whose verbatim overlap with the `benchmark` table reaches the threshold (default: 5%).

    Null and empty texts are kept. Rows are evaluated independently, so ids may be null and duplicate rows get
    the same result.
    """
    benchmark = Tables(spark, sf_dir).read_as_stored("benchmark")
    return remove_contaminated(docs, benchmark, settings.window, settings.min_percent)


def mixed_to_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their original id.

    Null is a valid source or id, and duplicate rows get the same result. Null and empty texts are sampled with
    their source; a source with no words at all is dropped.
    """
    return mix_sources(docs, settings.mixture)


def as_token_files(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    settings: Settings = Settings(),
    folder: str | None = None,
) -> DataFrame:
    """Write the token store, then read it back and return each row's location and checksum.

    All rows are written, ordered by id (nulls last) with a text hash as the tiebreaker. A null or empty text yields
    only the end token. The store is written to `folder`, which defaults to a new shared scratch directory.
    """
    folder = folder or new_scratch_path(spark)
    write_tokens(docs, folder, settings.tokenizer_path, settings.end_id)
    return checksum_tokens(spark, folder)


STAGES = [
    ("language_id", identified_languages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed_to_weights),
    ("token_index", as_token_files),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Apply the stages to `documents`, writing each result as a Parquet table that the next stage reads.

    Tables are written to `output_dir`, which defaults to a new shared scratch directory; token files go in its
    `token_store` table. A rerun in that directory resumes from the first stage that is incomplete or whose inputs
    or settings have changed. A corpus with no language labels requires `settings.dictionaries`.
    """
    tables = Tables(spark, sf_dir)
    output = Output(spark, output_dir)
    docs, upstream_tables = tables.read_as_stored("documents"), []
    saved_model = (
        load_dictionaries(spark, settings.dictionaries)
        if settings.dictionaries
        else None
    )
    _validate_language_model(docs, saved_model)
    dependencies = _get_stage_dependencies(tables, settings, saved_model)

    *filter_stages, (index_name, write_store) = STAGES
    for name, transform in filter_stages:
        stage = output.stage(reads=upstream_tables, depends_on=dependencies[name])
        docs = (
            stage.read(name)
            if stage.holds(name)
            else stage.write(name, transform(spark, docs, sf_dir, settings))
        )
        upstream_tables = [name]
    stage = output.stage(reads=upstream_tables, depends_on=dependencies[index_name])
    if not stage.holds(index_name, "token_store"):
        store = stage.table("token_store")
        store.publish(
            lambda path: stage.write(
                index_name, write_store(spark, docs, sf_dir, settings, path)
            )
        )
    return stage.read(index_name)


def _validate_language_model(
    docs: DataFrame, saved_model: dict[str, bytes] | None
) -> None:
    docs_with_letters = docs.filter(has_letter())
    is_missing = (
        docs_with_letters.filter("lang IS NOT NULL").isEmpty()
        if saved_model is None
        else not saved_model
    )
    if is_missing and not docs_with_letters.isEmpty():
        raise InputError(f"{_NO_MODEL_MESSAGE}.")


def _get_stage_dependencies(
    tables: Tables, settings: Settings, saved_model: dict[str, bytes] | None
) -> dict[str, list]:
    """Return each stage's dependencies other than its upstream table. Models are tracked by content, not by path."""
    return {
        "language_id": [
            tables.fingerprint("documents"),
            saved_model,
            settings.min_margin,
        ],
        "near_duplicates": [settings.shingle_words, settings.threshold],
        "decontamination": [
            tables.fingerprint("benchmark"),
            settings.window,
            settings.min_percent,
        ],
        "mixing": [settings.mixture],
        "token_index": [
            hashlib.sha256(Path(settings.tokenizer_path).read_bytes()).digest(),
            settings.end_id,
        ],
    }


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for each stage's table and the token files"
    )
    parser.add_argument(
        "--dictionaries",
        help="saved language model (default: learned from the column lang)",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=Settings.threshold,
        help="similarity of near duplicates",
    )
    parser.add_argument(
        "--tokenizer", help=f"tokenizer file (default: {TOKENIZER} in TOKENIZER_DIR)"
    )
    parser.add_argument(
        "--end-id", type=int, default=END_ID, help="token id that ends each document"
    )
    options = vars(parser.parse_args())
    run(
        build_session(),
        options.pop("tables"),
        options.pop("output"),
        Settings(**options),
    )
