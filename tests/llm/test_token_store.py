import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.orc as orc
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from areascope.llm import queries, tokenizing
from areascope.llm.token_store import read_tokens, write_tokens
from areascope.llm.tokenizing import TextEncoder, tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import rows, stored

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_texts(tokenizer_name: str, texts: list, end_id: int) -> list[list[int]]:
    tokenizer = load_tokenizer(tokenizer_name)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_tokens_round_trip_in_doc_id_order(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b <|startoftext|>",
        "e ́ é ΟΔΟΣ ΟΔΟΣ. it 's",
        generate_text(0, 60_000, "cc"),
    ]
    texts += [generate_text(i, i, "bb") for i in range(60)]
    write_tokens(
        make_documents_df(spark, texts), str(tmp_path), tokenizer_file(name), end_id=7
    )
    token_ids = encode_texts(name, texts, 7)
    offsets = accumulate(map(len, token_ids), initial=0)
    assert rows(read_tokens(spark, str(tmp_path))) == list(
        zip(range(len(token_ids)), offsets, map(len, token_ids), token_ids)
    )
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    assert len(files) > 1
    assert [
        row for file in files for row in orc.read_table(file)["ids"].to_pylist()
    ] == token_ids


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        *".,.,!'  \n\x85\xa0\u0301\u0307",
        *"aIsSTÉΣİß7中",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "The",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encoder = TextEncoder(load_tokenizer(WORD_TOKENIZER), 2)
    assert encoder(pa.array(texts)).to_pylist() == encode_texts(
        WORD_TOKENIZER, texts, 2
    )


def test_words_are_cached_only_when_tokenizer_drops_whitespace():
    assert TextEncoder(load_tokenizer(WORD_TOKENIZER), 2).by_word
    assert not TextEncoder(load_tokenizer(BYTE_TOKENIZER), 2).by_word


def test_writes_duplicate_and_null_ids_and_rejects_overwrite(spark, tmp_path):
    docs_df = make_documents_df(
        spark, ["a", "b c", "b c", None], doc_id=[None, 5, 5, -1]
    )
    write_tokens(docs_df, str(tmp_path), tokenizer_file(WORD_TOKENIZER), 2)
    token_spans = rows(read_tokens(spark, str(tmp_path)).drop("ids"))
    assert token_spans == [(-1, 0, 1), (5, 1, 3), (5, 4, 3), (None, 7, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df, str(tmp_path), tokenizer_file(WORD_TOKENIZER), 2)


def test_row_indexes_and_bloom_filters_prune_row_groups(spark, tmp_path):
    docs_df = spark.range(0, 80_000, 2).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    write_tokens(docs_df, str(tmp_path), tokenizer_file(WORD_TOKENIZER), 2)

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The odd ID is absent but within a row group's min/max range, so only the Bloom filter can prune that group.
    assert (count_scanned_rows(10_000), count_scanned_rows(10_001)) == (1000, 0)
    assert rows(
        read_tokens(spark, str(tmp_path), [10_000, 10_001]), "doc_id", "start"
    ) == [(10_000, 15_000)]


def test_stored_documents_match_reference(spark, small_dir):
    doc_ids, texts = zip(*rows(stored(small_dir, "documents"), "doc_id", "text"))
    token_ids = encode_texts(WORD_TOKENIZER, texts, 2)
    checksums = [
        zlib.crc32(struct.pack(f"<{len(doc_tokens)}I", *doc_tokens))
        for doc_tokens in token_ids
    ]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            checksums,
        )
    )
    assert rows(queries.token_files(spark, small_dir)) == expected
