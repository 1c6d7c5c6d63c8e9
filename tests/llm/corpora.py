"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00",
    "a b c\x1fd\x85e",
    "İ ẞ É 😀😀 中文",
    "\n\nsame\nsame\n \n \n",
]

SYLLABLES = {
    "aa": "th er on in ing ed st wh ou ea".split(),
    "bb": "sch ung keit ei ü ö pf ge ver tz".split(),
    "cc": "eau oi é ç que ment aux ier elle pa".split(),
}


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique words."""
    words = text.split()
    rng = random.Random(str(seed))
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def make_documents_table(texts: Sequence[str | None], **columns: Sequence) -> pa.Table:
    """Build a documents table with sequential ids from 0. Values in `columns` override the defaults."""
    defaults = {
        "doc_id": range(len(texts)),
        "lang": ["aa"] * len(texts),
        "source": ["web"] * len(texts),
    }
    return pa.table(
        {
            name: list(values)
            for name, values in (defaults | columns | {"text": texts}).items()
        },
        DOCUMENTS_SCHEMA,
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, **columns)).repartition(3)


def write_corpus(folder: Path, documents: pa.Table, items: Iterable[tuple] = ()) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(documents, folder / "documents.parquet")
    benchmark = pa.Table.from_pylist(
        [dict(zip(BENCHMARK_SCHEMA.names, item)) for item in items], BENCHMARK_SCHEMA
    )
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those used by the operators."""
    names = (
        "row id key _key _piece _pieces _rank host size rate seed target weight source_key doc_hash text_hash start "
        "end component group tile tie shard ids found guess section part candidates spans secrets owner Matches "
        "n_words Removed Score rejected Runs row_id links groups page payload first original content position"
    )
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in [*names.split(), "a.b"])
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
