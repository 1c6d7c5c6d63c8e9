import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areascope.llm import anchors, queries, suffix_dedup
from areascope.llm.hashed_suffixes import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    sha256,
    write_corpus,
    make_documents_table,
)
from tests.support import rows, stored

EXTRA_COLUMNS = "n_passage_words", "kept_text", "removed"


def pad_suffixes(suffixes: list[list[int]]) -> np.ndarray:
    width = max(map(len, suffixes)) + 1
    return np.array(
        [suffix + [0] * (width - len(suffix)) for suffix in suffixes], np.uint16
    )


def assert_matches_brute_force(spark, texts: list, length: int) -> None:
    result_df = suffix_dedup.remove_repeats(
        make_documents_df(spark, texts), length
    ).select("doc_id", "removed", "kept_bytes")
    actual = sorted(
        (row.doc_id, len(row.removed), sha256(bytes(row.kept_bytes)))
        for row in result_df.collect()
    )
    assert actual == [
        (row[0], *row[3:])
        for row in brute_force.find_repeated_passages(list(enumerate(texts)), length)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=20),
        min_size=1,
        max_size=4,
    )
)
def test_hashed_mergesort_sorts_each_group(groups):
    suffixes = [suffix for group in groups for suffix in group]
    order, _ = sort_suffixes(
        pad_suffixes(suffixes),
        np.array([len(group) for group in groups]),
        bases=[1_000_003],
    )
    assert [suffixes[row] for row in order] == [
        suffix for group in groups for suffix in sorted(group)
    ]


def test_hash_collision_is_detected_and_retried_with_next_base():
    # With base 1, prefixes that are anagrams have the same hash.
    symbols = pad_suffixes([[2, 1, 5, 5, 5, 5, 1], [1, 2, 5, 5, 5, 5, 9]])
    group_sizes = np.array([2])
    with pytest.raises(ArithmeticError):
        sort_suffixes(symbols, group_sizes, bases=[1])
    order, lcp_lengths = sort_suffixes(symbols, group_sizes, bases=[1, 257])
    assert (order.tolist(), lcp_lengths.tolist()) == ([1, 0], [-1, 0])


def test_periodic_text_produces_few_anchor_runs():
    runs = anchors.AnchorFinder(400)(pa.array(["a" * 200_000, "The " * 50_000]))
    assert all(len(doc_runs) < 30 for doc_runs in runs)


@pytest.mark.parametrize("length", [1, 5, 14])
def test_random_small_alphabet_texts_match_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(anchors, "WINDOWS_PER_BLOCK", 97)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aabé", k=rng.randrange(12 * length)))
        for _ in range(4 * length)
    ]
    assert_matches_brute_force(
        spark,
        [*texts, *EDGE_CASE_TEXTS, "ab" * 40, "c" * length, "d" * (length + 1)],
        length,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_anchors_are_split_without_missing_duplicates(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECES_PER_PART", 8)
    rng = random.Random(2)

    def generate_noise() -> str:
        return "".join(rng.choices("0123", k=6))

    # The shared passage is just below the minimum length, so matches depend on the surrounding bytes.
    texts = [
        f"{generate_text(n, 3)}{generate_noise()}{generate_text('shared', 20)[:34]}{generate_noise()}{generate_text(-n, 3)}"
        for n in range(150)
    ]
    assert_matches_brute_force(spark, texts + [generate_text("copied", 12)] * 60, 40)


def test_removes_repeated_passages_of_at_least_400_bytes(spark, tmp_path):
    passage = generate_text("passage", 200, "cc").encode()[:600].decode(errors="ignore")
    long_text = generate_text("long", 60_000)
    ascii_passage = generate_text("limit", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{ascii_passage[:399]}2",
        f"3{ascii_passage[:399]}4",
        f"5{ascii_passage[500:900]}6",
        f"7{ascii_passage[500:900]}8",
        f"à{passage}à {generate_text(1, 90)} è{passage}è",
        ascii_passage[500:700],
        ascii_passage[700:900],
        long_text,
        replace_random_words(long_text[:20_000], 0, 30),
        "la " * 500,
    ]
    result_df = queries.repeated_passages(
        spark, write_corpus(tmp_path, make_documents_table(texts))
    )
    assert rows(result_df.drop(*EXTRA_COLUMNS)) == brute_force.find_repeated_passages(
        list(enumerate(texts)), 400
    )
    for doc_id, kept_text, removed_spans in rows(
        result_df, "doc_id", "kept_text", "removed"
    ):
        text_bytes = bytearray((texts[doc_id] or "").encode())
        for span in reversed(removed_spans):
            del text_bytes[span["start"] : span["end"]]
        assert kept_text == text_bytes.decode(errors="replace")


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    docs_df = make_documents_df(
        spark,
        [first, first, second, third, third + " and more"],
        doc_id=[1, 1, 1, None, None],
    )
    actual = rows(suffix_dedup.remove_repeats(docs_df), "doc_id", "kept_text")
    assert actual == [(1, ""), (1, ""), (1, second), (None, ""), (None, " and more")]


def test_stored_documents_match_brute_force(spark, small_dir):
    docs = rows(stored(small_dir, "documents"), "doc_id", "text")
    result_df = queries.repeated_passages(spark, small_dir)
    assert rows(result_df.drop(*EXTRA_COLUMNS)) == brute_force.find_repeated_passages(
        docs, 400
    )
    repeated_positions = brute_force.find_repeated_word_positions(
        [text for _, text in docs], 51
    )
    assert rows(result_df, "doc_id", "n_passage_words") == [
        (row[0], len(positions)) for row, positions in zip(docs, repeated_positions)
    ]


@pytest.mark.parametrize("length", [3, 51])
def test_passage_length_is_measured_in_words_not_bytes(spark, length):
    passage_51_words, passage_50_words = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("ab", (51, 50))
    )
    texts = [
        f"{generate_text(n, 9 * n)} {passage} end{n}"
        for n, passage in enumerate(
            [passage_51_words, passage_51_words.replace(" ", "\n\t")]
        )
    ]
    texts += [f"start{n} {passage_50_words} end{n}" for n in range(300)] + [
        *EDGE_CASE_TEXTS,
        "la " * 51,
        "na " * 52,
        generate_text(0, 5000),
    ]
    result_df = suffix_dedup.remove_repeats(
        make_documents_df(spark, texts), passage_words=length
    )
    actual = rows(result_df, "doc_id", "passages", "removed")
    covered_positions = [
        {n for span in passages for n in range(span["start"], span["end"])}
        for _, passages, _ in actual
    ]
    assert covered_positions == brute_force.find_repeated_word_positions(
        texts, length
    ) and not any(removed_spans for *_, removed_spans in actual)
