"""Tests for periodic run detection. The repeated passages in these texts are synthetic."""

import math
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areascope.llm import queries
from areascope.llm.periodic_runs import find_runs
from areascope.llm.suffix_automaton import SuffixAutomaton, find_maximal_runs
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import rows, stored

REPEAT_SPECS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 5)), max_size=8
)
REPETITIVE_SEQUENCES = REPEAT_SPECS.map(
    lambda specs: [word for pattern, repeats in specs for word in pattern * repeats]
)


def fibonacci_word(size: int) -> list[str]:
    """Return a prefix of the Fibonacci word, which is among the sequences with the most periodic runs."""
    previous, current = ["a"], ["a", "b"]
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


@settings(deadline=None, database=None, max_examples=500)
@given(REPETITIVE_SEQUENCES)
def test_automaton_finds_each_run_exactly_once(words):
    assert sorted(find_maximal_runs(words)) == sorted(
        brute_force.find_periodic_runs(words, 2)
    )


@settings(deadline=None, database=None)
@given(REPETITIVE_SEQUENCES)
def test_segments_report_previous_end_position_of_each_suffix(words):
    automaton = SuffixAutomaton()
    text = "".join(map(str, words))
    for end, word in enumerate(words, 1):
        occurrences = (
            (size, text.rfind(text[end - size : end], 0, end - 1))
            for size in range(1, end)
        )
        longest_by_end = {
            start + size: size for size, start in occurrences if start >= 0
        }
        assert {
            previous_end: length
            for length, previous_end in automaton.append(word)
            if length
        } == longest_by_end


@pytest.mark.parametrize(
    "words",
    [
        ["a"] * 20_000,
        fibonacci_word(20_000),
        [n.bit_count() % 2 for n in range(20_000)],
    ],
)
def test_segment_updates_per_word_are_amortized_logarithmic(words):
    automaton = SuffixAutomaton()
    assert sum(len(automaton.append(word)) for word in words) < len(words) * math.log2(
        len(words)
    )


def test_long_run_uses_under_100_bytes_per_word():
    words = list(range(500)) * 60
    tracemalloc.start()
    try:
        runs, (_, peak) = (
            list(find_maximal_runs(words)),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert runs == [(0, len(words), 500)] and peak < 100 * len(words)


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_prefiltering_preserves_all_runs(spark, min_words):
    rng = random.Random(min_words)

    def generate_periodic_words() -> list[str]:
        pattern = rng.choices("abcdefg"[: rng.randint(1, 7)], k=rng.randint(1, 14))
        return (pattern * 14)[: rng.randint(1, 2 * len(pattern) + 12)]

    texts = [
        " ".join(
            word for _ in range(rng.randrange(7)) for word in generate_periodic_words()
        )
        for _ in range(400)
    ]
    actual = rows(
        find_runs(make_documents_df(spark, texts), min_words), "doc_id", "runs"
    )
    expected = [
        brute_force.find_periodic_runs(text.split(), min_words) for text in texts
    ]
    assert [[tuple(run.values()) for run in runs] for _, runs in actual] == expected


def test_nested_runs_collapse_to_one_period(spark):
    (row,) = find_runs(
        make_documents_df(spark, ["Start\n" + ("la " * 12 + "da\t") * 3 + "End"])
    ).collect()
    assert [tuple(run) for run in row.runs] == [
        (1, 12, 1),
        (1, 39, 13),
        (14, 12, 1),
        (27, 12, 1),
    ]
    assert (row.collapsed_text, row.n_words, row.n_dropped) == (
        "Start la da End",
        41,
        37,
    )


def test_report_handles_edge_cases_ties_and_boundaries(spark):
    phrase = "a b c d e f "
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 11,
        "x " * 12,
        "x " * 12,
        phrase,
        phrase,
        phrase * 2,
        (phrase * 2)[:-3],
        (phrase + "g ") * 2,
    ]
    texts += [
        "x X " * 6,
        "x " * 12 + "y z " * 6,
        f"{phrase}gap {phrase}",
        " ".join(fibonacci_word(700)),
        "😀 é " * 9,
    ]
    expected = [
        (doc_id, *brute_force.build_periodic_run_report(brute_force.words(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(
            queries.report_runs(
                make_documents_df(spark, texts)
                .coalesce(1)
                .sortWithinPartitions("doc_id")
            )
        )
        == expected
    )


def test_long_texts_are_scanned_without_truncation(spark):
    period = " ".join(f"w{i}" for i in range(40_000))
    texts = [
        f"{period} {period} w0 end",
        f"{generate_text(0, 150_000)} {'0 1 2 ' * 30_000}",
    ]
    assert rows(
        queries.report_runs(make_documents_df(spark, texts)),
        "doc_id",
        "n_runs",
        "start",
        "length",
        "period",
    ) == [
        (0, 1, 0, 80_001, 40_000),
        (1, 1, 150_000, 90_000, 3),
    ]


def test_rejects_min_words_of_one(spark):
    with pytest.raises(ValueError):
        find_runs(make_documents_df(spark, ["a"]), min_words=1)


def test_report_matches_brute_force_on_stored_documents(spark, small_dir):
    docs = rows(stored(small_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, *brute_force.build_periodic_run_report(brute_force.words(text)))
        for doc_id, text in docs
    ]
    assert rows(queries.looping_passages(spark, small_dir)) == expected
