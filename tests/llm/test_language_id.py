import re
import zlib

import pytest
import zstandard

from areascope.llm import queries
from areascope.llm.language_id import (
    fit_dictionaries,
    identify_language,
    keep_identified,
    load_dictionaries,
    save_dictionaries,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    write_corpus,
    make_documents_table,
)
from tests.support import rows, stored

LANGUAGES = [*SYLLABLES, "cc"] * 30
TEXTS = [generate_text(i, 80, language) for i, language in enumerate(LANGUAGES)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(
        make_documents_df(
            spark,
            [*TEXTS, None, "123", "no label"],
            lang=[*LANGUAGES, "xx", "yy", None],
        )
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark, dictionaries):
    assert list(dictionaries) == ["cc", "aa", "bb"]
    assert (
        fit_dictionaries(
            make_documents_df(spark, TEXTS * 2, lang=LANGUAGES * 2).repartition(5)
        )
        == dictionaries
    )
    small_dictionaries = fit_dictionaries(
        make_documents_df(spark, TEXTS, lang=LANGUAGES),
        excerpts_per_language=3,
        excerpt_chars=50,
    )
    assert all(
        100 < len(content.decode()) <= 3 * 52 for content in small_dictionaries.values()
    )


def test_duplicates_do_not_change_language_sample(spark):
    docs = make_documents_df(spark, TEXTS[:3], lang=["aa"] * 3)
    duplicated_df = docs.selectExpr("*", "explode(sequence(1, 3000)) AS copy")
    assert fit_dictionaries(duplicated_df, excerpts_per_language=3) == fit_dictionaries(
        docs, excerpts_per_language=3
    )


def test_rejects_unidentifiable_texts(spark, dictionaries):
    texts = [
        generate_text("new", 40, "bb").upper(),
        "Совсем другой язык без образца",
        None,
        "",
        "12 + 34 …",
        "😀",
    ]
    docs = make_documents_df(spark, texts)
    predictions = rows(
        identify_language(docs, dictionaries), "doc_id", "lang_pred", "rejected"
    )
    assert predictions == [
        (0, "bb", False),
        (1, "cc", True),
        *((doc_id, "und", True) for doc_id in range(2, 6)),
    ]
    assert rows(keep_identified(docs, dictionaries)) == [(0, texts[0], "aa", "web")]


def test_predictions_match_reference_implementation(spark, dictionaries):
    def get_compressed_size(data: bytes, content: bytes) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=5)
        compressor = zstandard.ZstdCompressor(
            5, dictionary, write_content_size=False, write_dict_id=False
        )
        return sum(
            len(compressor.compress(data[start : start + 256]))
            for start in range(0, len(data), 256)
        )

    texts = [
        f"{generate_text(i, 3 * i, 'aa').title()}, 12; {generate_text(i, 90 - 3 * i, LANGUAGES[i])}!"
        for i in range(31)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        data = re.sub(r"[\W\d]+", " ", f" {text.lower()} ").encode()
        sizes = {
            language: get_compressed_size(data, content)
            for language, content in dictionaries.items()
        }
        best, second_best = sorted(sizes, key=sizes.get)[:2]
        margin = 1 - sizes[best] / sizes[second_best]
        expected.append((doc_id, best, pytest.approx(margin), margin < 0.01))
    predictions = identify_language(make_documents_df(spark, texts), dictionaries)
    assert rows(predictions, "doc_id", "lang_pred", "score", "rejected") == expected


def test_dictionary_round_trip_preserves_order(spark, dictionaries, tmp_path):
    save_dictionaries(spark, dictionaries, str(tmp_path / "model"))
    assert list(load_dictionaries(spark, str(tmp_path / "model")).items()) == list(
        dictionaries.items()
    )


def test_accepts_short_texts_in_known_languages(spark, dictionaries):
    languages = [*SYLLABLES] * 50
    docs = make_documents_df(
        spark,
        [generate_text(-i, 15, language) for i, language in enumerate(languages, 1)],
    )
    predictions = rows(
        identify_language(docs, dictionaries), "doc_id", "lang_pred", "rejected"
    )
    assert predictions == [
        (doc_id, language, False) for doc_id, language in enumerate(languages)
    ]


def test_long_text_is_classified_without_truncation(spark, dictionaries):
    text = f"{generate_text(0, 20_000, 'aa')} {generate_text(0, 150_000, 'bb')}"
    assert rows(
        identify_language(make_documents_df(spark, [text]), dictionaries),
        "lang_pred",
        "rejected",
    ) == [("bb", False)]


def test_handles_one_or_zero_dictionaries(spark, dictionaries):
    docs = make_documents_df(spark, [generate_text("new", 40)])
    assert rows(
        identify_language(docs, {"aa": dictionaries["aa"]}), "lang_pred", "rejected"
    ) == [("aa", False)]
    assert rows(identify_language(docs, {}), "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        "zz" if is_held_out(doc_id) else language
        for doc_id, language in enumerate(LANGUAGES)
    ]
    result = queries.document_languages(
        spark, write_corpus(tmp_path, make_documents_table(TEXTS, lang=labels))
    )
    assert rows(result, "doc_id", "lang_pred") == list(enumerate(LANGUAGES))


def test_held_out_accuracy_on_stored_documents(spark, medium_dir):
    true_labels = dict(rows(stored(medium_dir, "documents"), "doc_id", "lang"))
    result = rows(
        queries.document_languages(spark, medium_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "rejected",
    )
    assert [row[:2] for row in result] == [
        (doc_id, is_held_out(doc_id)) for doc_id in true_labels
    ]
    is_correct = [
        true_labels[doc_id] == language
        for doc_id, held_out, language, _, _ in result
        if held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97
    assert all(0 <= row[3] <= 1 for row in result) and sum(
        row[4] for row in result
    ) <= 0.02 * len(result)
