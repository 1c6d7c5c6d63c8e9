import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from areascope.llm import decontamination, queries
from areascope.llm.benchmark_search import BenchmarkSearch
from areascope.llm.suffix_array import SuffixArray
from areascope.operators import skew
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
    make_documents_table,
)
from tests.support import rows, stored

COLUMNS = "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
BENCHMARK_SCHEMA = "item_id bigint, text string"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 2]), max_size=80))
def test_suffix_array_is_sorted(codes):
    codes = [*codes, 0]
    order = SuffixArray(np.array(codes), len(codes)).order.tolist()
    suffixes = [codes[start : codes.index(0, start)] for start in order]
    assert (
        suffixes == sorted(suffixes) and sorted(order) == np.flatnonzero(codes).tolist()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("block_chars", "broadcast_bytes"), [(10**6, 0), (400, 10**8), (200, 0)]
)
def test_overlap_matches_brute_force_on_edge_cases(
    spark, tmp_path, monkeypatch, block_chars, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 3000)
    rng = random.Random(0)

    def generate_repetitive_text(word_limit: int) -> str:
        return "".join(
            rng.choices(["a ", "A, ", "é-", "é "], k=rng.randrange(word_limit))
        )

    items = [
        (
            i,
            (
                "a " * 13 + generate_repetitive_text(20)
                if i % 5 == 0
                else "é a " * 2 + generate_repetitive_text(40) + "a é " * 4
            ),
        )
        for i in range(12)
    ]
    items += [(20, "Short item!"), (20, "Short item!"), (20, "same_id"), (21, "item")]
    items += [(22, None), (23, "?!"), (None, "no id")]
    texts = [generate_repetitive_text(300) for _ in range(60)] + [
        *EDGE_CASE_TEXTS,
        "a " * 5000,
        "SHORT",
        "item: same id, no ID",
        "short\nitem",
    ]
    texts.append(f"{generate_text(0, 200_000)} short item")
    result = queries.benchmark_overlap(
        spark, write_corpus(tmp_path, make_documents_table(texts), items)
    )
    assert rows(result, *COLUMNS) == brute_force.compute_benchmark_overlap(
        list(enumerate(texts)), items
    )


def test_reports_longest_matches_with_offsets(spark):
    item_words = [f"w{i}" for i in range(60)]
    text = " ".join(
        ["x", "y", *item_words[10:40], "z", *item_words[45:57], "z", *item_words[:13]]
    )
    benchmark = spark.createDataFrame([(7, " ".join(item_words))], BENCHMARK_SCHEMA)
    (row,) = decontamination.find_contamination(
        make_documents_df(spark, [text]), benchmark
    ).collect()
    assert [tuple(match) for match in row.matches] == [
        (2, 30, "7", 10),
        (46, 13, "7", 0),
    ]
    assert (row.n_hit, row.longest_match, row.item_ids) == (43, 30, ["7"])


@pytest.mark.parametrize("block_chars", [10**6, 90])
def test_matches_are_maximal_regardless_of_block_size(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    rng = random.Random(1)
    items = ["".join(rng.choices("abc", k=size)) for size in range(2, 20)]
    texts = ["".join(rng.choices("abc", k=size)) for size in range(60)]

    def find_maximal_matches(text: str) -> list[tuple]:
        by_span = {}
        for item_id, item in sorted((str(i), item) for i, item in enumerate(items)):
            for start, end in combinations(range(len(text) + 1), 2):
                if end - start >= min(4, len(item)) and text[start:end] in item:
                    by_span.setdefault(
                        (start, end),
                        (start, end - start, item_id, item.find(text[start:end])),
                    )
        return sorted(
            by_span[a, b]
            for a, b in by_span
            if sum(c <= a and b <= d for c, d in by_span) == 1
        )

    benchmark = spark.createDataFrame(enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    result = decontamination.find_contamination(
        make_documents_df(spark, [*map(" ".join, texts)]), benchmark, window=4
    )
    actual = [
        [tuple(match.values()) for match in matches]
        for _, matches in rows(result, "doc_id", "matches")
    ]
    assert actual == [*map(find_maximal_matches, texts)]


def test_passage_shared_by_many_items_matches_once_per_occurrence():
    instruction = generate_text("instruction", 20)
    search = BenchmarkSearch(
        {f"{instruction} q{i}".encode(): {str(i)} for i in range(3000)}, 13
    )
    (result,) = search(pa.array([f"{instruction} and " * 5000])).to_pylist()
    assert (len(result["matches"]), len(result["item_ids"])) == (5000, 3000)


def test_deduplicates_items_and_reports_all_ids(spark):
    items = [(i, ("Red fox", "red, FOX!")[i % 2]) for i in range(100, 600)]
    docs = make_documents_df(spark, ["a red fox " * 1000])
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    (row,) = decontamination.find_contamination(docs, benchmark).collect()
    assert [tuple(match) for match in row.matches] == [
        (start, 2, "100", 0) for start in range(1, 3000, 3)
    ]
    assert row.item_ids == [str(item_id) for item_id, _ in items]


def test_duplicate_items_add_little_memory_overhead():
    shard = pa.array([" the ".join(generate_text(i, 100).split()) for i in range(500)])

    def measure_peak_bytes(n_items: int) -> int:
        search = BenchmarkSearch({b"the": set(map(str, range(n_items)))}, 13)
        tracemalloc.start()
        search(shard)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(1) * 1.2 > measure_peak_bytes(500)


def test_searches_only_suffixes_with_matching_seed(monkeypatch):
    items = [generate_text(i, 60) for i in range(2000)]
    search = BenchmarkSearch(
        {item.encode(): {str(i)} for i, item in enumerate(items)}, 13
    )
    searched = []
    original_search = SuffixArray.search
    monkeypatch.setattr(
        SuffixArray,
        "search",
        lambda *args: searched.extend(args[2]) or original_search(*args),
    )
    result = search(
        pa.array([generate_text("clean", 50_000), f"before {items[7]} after"])
    )
    assert (
        result.field("item_ids").to_pylist() == [[], ["7"]]
        and len(searched) == 60 - 13 + 1
    )


def test_block_checkpoints_exclude_text_and_broadcasts_are_destroyed(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 50)
    items = [(i, generate_text(i, 20)) for i in range(3)]
    docs = make_documents_df(spark, [" x ".join(text for _, text in items), "clean"])
    checkpoint_columns = []
    destroyed = []
    checkpoint = type(docs).checkpoint
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: checkpoint_columns.append(df.columns) or checkpoint(df),
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda block: destroyed.append(block) or destroy(block)
    )
    result = decontamination.find_contamination(
        docs, spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert rows(result, "doc_id", "n_hit", "item_ids") == [
        (0, 60, ["0", "1", "2"]),
        (1, 0, []),
    ]
    assert checkpoint_columns == [
        ["item_id", "text"],
        *[["key", "found"]] * 2,
        ["key", "matches", "item_ids"],
    ]
    assert len(destroyed) == 2


def test_removes_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text("item", 13, "bb")
    texts = [
        f"{item} {generate_text(0, 247)}",
        f"{item} {generate_text(0, 248)}",
        generate_text(1, 50),
        generate_text(1, 50),
        item,
        None,
    ]
    docs = make_documents_df(spark, texts, doc_id=[0, 1, 2, 2, None, None])
    clean_df = decontamination.remove_contaminated(
        docs, spark.createDataFrame([(0, item)], BENCHMARK_SCHEMA)
    )
    assert rows(clean_df, "doc_id", "text") == [
        (1, texts[1]),
        (2, texts[2]),
        (2, texts[3]),
        (None, None),
    ]
    assert decontamination.remove_contaminated(
        docs, spark.createDataFrame([], BENCHMARK_SCHEMA)
    ).count() == len(texts)


def test_overlap_matches_brute_force_on_stored_documents(spark, medium_dir):
    docs = rows(stored(medium_dir, "documents"), "doc_id", "text")
    items = rows(stored(medium_dir, "benchmark"))
    assert rows(
        queries.benchmark_overlap(spark, medium_dir), *COLUMNS
    ) == brute_force.compute_benchmark_overlap(docs, items)
