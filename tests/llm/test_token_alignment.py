import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from areascope.llm import queries, token_alignment, token_bytes
from areascope.llm.arrays import sizes_to_offsets
from areascope.llm.galloping import galloping_search
from areascope.llm.token_alignment import align_tokens, count_links
from areascope.llm.tokenizing import tokenizer_file
from areascope.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    sha256,
    write_corpus,
    make_documents_table,
)
from tests.support import rows, stored

FRAGMENTS = [
    *" \n\r\t\x00\x85\xa0 \u3000▁'.sé1中😀я",
    " ",
    " ",
    "à",
    "the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]


def get_tokenizer_paths() -> list[str]:
    return [tokenizer_file(name) for name in queries.ALIGNED_TOKENIZERS]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(get_tokenizer_paths()[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=get_tokenizer_paths()[1])


def expected_alignment(
    text: str | None,
) -> tuple[list[int], list[int], str, list[tuple[int, int]]]:
    """Return both token ID lists, groups and links by encoding the full text and mapping each byte to its token."""
    a_tokenizer, b_tokenizer = tokenizers()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text or "")
    a_bytes = [
        bytes(
            ord(c) if ord(c) < 256 else NON_PRINTABLE_BYTES[ord(c) - 256]
            for c in a_tokenizer.id_to_token(i)
        )
        for i in a_ids
    ]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, b_ids)
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], "", []
    byte_to_token = [
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (a_bytes, b_bytes)
    ]
    common_offsets = sorted(
        set(accumulate(map(len, a_bytes))) & set(accumulate(map(len, b_bytes)))
    )
    group_bounds = [
        (0, 0),
        *(
            (byte_to_token[0][end - 1] + 1, byte_to_token[1][end - 1] + 1)
            for end in common_offsets
        ),
    ]
    groups = [
        f"{','.join(map(str, a_ids[i:k]))}|{','.join(map(str, b_ids[j:m]))}"
        for (i, j), (k, m) in pairwise(group_bounds)
    ]
    return a_ids, b_ids, ";".join(groups), sorted(set(zip(*byte_to_token)))


def expected_report(docs: list[tuple]) -> list[tuple]:
    alignments = [expected_alignment(text) for _, text in docs]
    pairs = [
        [(a_ids[i], b_ids[j]) for i, j in links]
        for a_ids, b_ids, _, links in alignments
    ]
    doc_counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (doc_id, len(a_ids), len(b_ids), groups.count("|"), len(doc_pairs))
        + (
            sum(doc_counts[pair] == max_counts[pair[0]] for pair in doc_pairs),
            sum(map(doc_counts.get, doc_pairs)),
            groups and sha256(groups),
        )
        for (doc_id, _), (a_ids, b_ids, groups, _), doc_pairs in zip(
            docs, alignments, pairs
        )
    ]


@pytest.fixture(scope="module")
def encoder():
    return token_bytes.PairEncoder(
        [*map(token_bytes.TokenizerFile.read, get_tokenizer_paths())]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.integers(1, 2000)), min_size=1, max_size=5
    ),
    st.integers(0),
)
def test_galloping_search_matches_binary_search(sizes, seed):
    rng = np.random.default_rng(seed)
    values = [np.cumsum(rng.integers(1, 9, size)) for _, size in sizes]
    targets = [
        np.sort(rng.integers(0, group_values[-1] + 1, size))
        for (size, _), group_values in zip(sizes, values)
    ]
    counts = np.array(sizes)[:, 0]
    offsets = sizes_to_offsets(np.array(sizes)[:, 1])
    ranks = galloping_search(
        np.concatenate(targets),
        counts,
        np.concatenate(values),
        offsets[:-1],
        offsets[1:] - 1,
    )
    expected = [
        start + np.searchsorted(group_values, group_targets)
        for start, group_values, group_targets in zip(offsets, values, targets)
    ]
    assert ranks.tolist() == np.concatenate(expected).tolist()


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_word
    for side, tokens in enumerate(encoder(pa.array(texts))):
        actual = [
            tokens.ids[start:stop].tolist() for start, stop in pairwise(tokens.bounds)
        ]
        assert actual == [expected_alignment(text)[side] for text in texts]


def test_full_text_encoding_and_cache_overflow_preserve_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(token_bytes, "CACHE_BYTES", 2000)
    for seed in range(8):
        monkeypatch.setattr(encoder, "by_word", seed < 6)
        texts = [generate_text(seed, 300, "cc"), "", "a▁b", " "]
        expected = [
            [token for text in texts for token in expected_alignment(text)[side]]
            for side in (0, 1)
        ]
        assert [tokens.ids.tolist() for tokens in encoder(pa.array(texts))] == expected


def test_all_outputs_match_reference_for_edge_case_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 500)
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "1234567890" * 40,
        " " * 333,
        "=" * 999,
        generate_text(0, 60_000, "bb"),
    ]
    alignments = (
        align_tokens(make_documents_df(spark, texts), *get_tokenizer_paths())
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for text, row in zip(texts, alignments, strict=True):
        a_ids, b_ids, groups, links = expected_alignment(text)
        assert (row["a_ids"], row["b_ids"], row["groups"]) == (a_ids, b_ids, groups)
        assert [(link["a"], link["b"]) for link in row["links"]] == links
        pair_counts = sorted(Counter((a_ids[i], b_ids[j]) for i, j in links).items())
        assert [
            ((pair["a_id"], pair["b_id"]), pair["links"]) for pair in row["id_pairs"]
        ] == pair_counts


def test_counts_pairs_once_per_document_and_marks_all_ties_as_best(spark):
    a_tokenizer, b_tokenizer = tokenizers()
    counts = rows(
        count_links(
            align_tokens(
                make_documents_df(spark, ["the the 12", "the"]),
                *get_tokenizer_paths(),
                outputs=["id_pairs"],
            )
        )
    )
    assert sorted(
        (a_tokenizer.id_to_token(a_id), b_tokenizer.id_to_piece(b_id), *rest)
        for a_id, b_id, *rest in counts
    ) == [
        *(("Ġ12", piece, 1, True) for piece in "12▁"),
        ("Ġthe", "▁the", 2, True),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("broadcast_pairs", [0, 100, 10**6])
def test_report_matches_reference_with_broadcast_or_shuffled_counts(
    spark, tmp_path, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 10)
    texts = [generate_text(i % 30, 50, ("aa", "cc")[i % 2]) for i in range(45)] + [
        *EDGE_CASE_TEXTS,
        "a▁b",
    ]
    docs = [*enumerate(texts), (99, "twice"), (99, "twice"), (None, "no id")]
    table = make_documents_table(
        [text for _, text in docs], doc_id=[doc_id for doc_id, _ in docs]
    )
    assert rows(
        queries.tokenizer_alignment(spark, write_corpus(tmp_path, table))
    ) == expected_report(docs)


def test_rejects_unknown_outputs(spark):
    with pytest.raises(ValueError, match="tokens"):
        align_tokens(
            make_documents_df(spark, ["a"]), *get_tokenizer_paths(), outputs=["tokens"]
        )


def test_stored_documents_match_reference(spark, small_dir):
    docs = rows(stored(small_dir, "documents"), "doc_id", "text")
    assert rows(queries.tokenizer_alignment(spark, small_dir)) == expected_report(docs)
