import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areascope.llm import crowds, jaccard_join, queries
from areascope.llm.parity_sketches import (
    BANDS,
    JaccardSimilarity,
    bit_sketches,
    fold_to_common_width,
    sketch_texts,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import rows, stored


def assert_matches_brute_force(spark, texts: list, width: int, threshold: str) -> None:
    result = jaccard_join.similar_groups(
        make_documents_df(spark, texts), width, float(threshold)
    )
    assert rows(result) == brute_force.similar_groups(
        list(enumerate(texts)), width, threshold
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from(["0.5", "0.8", "0.85", "1"]),
    st.integers(),
)
def test_sets_at_threshold_share_more_keys_than_join_skips(
    n_shared, split_ratio, threshold, seed
):
    similarity = JaccardSimilarity(1, Fraction(threshold))
    n_different = int(n_shared / similarity.threshold) - n_shared
    words = [f"{seed}:{i}" for i in range(n_shared + n_different)]
    split_index = n_shared + round(split_ratio * n_different)
    texts = pa.array(
        [
            " ".join(words[:split_index]),
            " ".join(words[:n_shared] + words[split_index:]),
        ]
    )
    left_keys, right_keys = (
        set(sketch["keys"]) for sketch in sketch_texts(texts, similarity).to_pylist()
    )
    bands = [key % BANDS for key in left_keys & right_keys]
    assert any(bands.count(band) > similarity.spare_keys(band) for band in set(bands))


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5")])
def test_groups_match_brute_force_near_threshold(spark, width, threshold):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
    ]
    for size in (6, 13, 34, 67, 130, 262, 1030):
        original = generate_text(size, size)
        texts += [
            replace_random_words(original, (size, i), i * size // 400)
            for i in range(14)
        ]
        texts += [
            " ".join(original.split()[: size - size * trim // 20]) for trim in (3, 4, 7)
        ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts, width, threshold)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    docs = make_documents_df(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    assert rows(jaccard_join.similar_groups(docs, 4, 0.85)) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_splitting_large_buckets_into_blocks_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 4)
    monkeypatch.setattr(crowds, "BLOCKS_PER_SHELF", 3)
    original = generate_text("crowd", 120)
    dissimilar = [replace_random_words(original, i, 3) for i in range(40)]
    texts = (
        [replace_random_words(original, -i, 1) for i in range(1, 40)]
        + dissimilar
        + [f"{text} end" for text in dissimilar]
    )
    assert_matches_brute_force(
        spark, texts + [generate_text("copied", 50)] * 70, 4, "0.85"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.integers(0, 300), min_size=1, max_size=200), min_size=2, max_size=4
    )
)
def test_folded_sketch_hamming_distance_is_bounded_by_symmetric_difference(token_sets):
    sketches = fold_to_common_width(
        bit_sketches(
            pa.array([" ".join(map(str, tokens)) for tokens in token_sets]), width=1
        )
    )
    for sketch, tokens in zip(sketches, token_sets):
        assert np.bitwise_count(sketches[0] ^ sketch).sum() <= len(
            token_sets[0] ^ tokens
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_template_pages_match_brute_force_near_threshold(spark, monkeypatch):
    """Pages with up to 8 extra words match each other; those with up to 17 match the bare template, if present."""
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 4)
    monkeypatch.setattr(crowds, "BLOCKS_PER_SHELF", 3)
    texts = [generate_text("with bare", 100)]
    for template in (generate_text("with bare", 100), generate_text("without", 100)):
        pages = [f"{template} {generate_text(i, 8 + i % 14, 'bb')}" for i in range(70)]
        texts += pages + [f"{page} end" for page in pages[10::7]]
    assert_matches_brute_force(spark, texts, 4, "0.85")


def test_pages_sharing_only_a_template_produce_few_candidates(spark, monkeypatch):
    template = generate_text("template", 340)
    candidates = []
    original_links = jaccard_join._links
    texts = [
        " ".join([template, *(f"own{page}.{word}" for word in range(60))])
        for page in range(3000)
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda *args: candidates.extend(rows(args[1], "doc_id"))
        or original_links(*args),
    )
    groups = jaccard_join.similar_groups(
        make_documents_df(spark, [*texts, f"{texts[1234]} end"]), 4, 0.85
    )
    assert rows(groups.filter("doc_id != component_id"), "doc_id", "component_id") == [
        (3000, 1234)
    ]
    assert len(candidates) < len(texts) / 4


def test_long_texts_are_compared_without_truncation(spark):
    prefix = generate_text("start", 100_000)
    assert_matches_brute_force(
        spark,
        [
            f"{prefix} {generate_text(i, n_words)}"
            for i, n_words in enumerate((10, 5000, 40_000))
        ],
        5,
        "0.8",
    )


def test_deduplication_keeps_one_row_per_group(spark):
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    docs = [
        (7, first),
        (3, replace_random_words(first, 0, 1)),
        (5, second),
        (5, second),
        (8, None),
        (9, ""),
    ]
    docs += [(None, first)] * 2
    ids, texts = zip(*docs)
    deduplicated_df = jaccard_join.drop_near_duplicates(
        make_documents_df(spark, texts, doc_id=ids)
    )
    assert rows(deduplicated_df, "doc_id", "text") == [
        docs[i] for i in (1, 2, 4, 5, 6, 7)
    ]


def test_rows_with_same_id_are_treated_as_one_document(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 40)
    docs = make_documents_df(
        spark, [first, first, second, second, first], doc_id=[1, 2, 2, 3, None]
    )
    groups = jaccard_join.similar_groups(docs)
    assert rows(groups) == [
        (1, 26, 1),
        (2, 26, 1),
        (2, 36, 1),
        (3, 36, 1),
        (None, 26, None),
    ]


def test_groups_match_brute_force_on_stored_documents(spark, medium_dir):
    docs = rows(stored(medium_dir, "documents"), "doc_id", "text")
    assert rows(
        queries.near_duplicate_groups(spark, medium_dir)
    ) == brute_force.similar_groups(docs, 4, "0.85")
