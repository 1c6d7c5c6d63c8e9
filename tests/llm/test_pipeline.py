import os
import shutil
import subprocess
import sys
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from areascope.llm.language_id import fit_dictionaries, save_dictionaries
from areascope.llm.mixing import Mixture
from areascope.llm.token_store import read_tokens
from areascope.llm.tokenizing import tokenizer_file
from areascope.sinks.versioned import Output
from areascope.sources.tables import InputError
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_documents_df,
    replace_random_words,
    generate_text,
    write_corpus,
    make_documents_table,
    with_conflicting_columns,
)
from tests.support import rows

NUM_CLEAN_DOCS = 60


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    languages = [*SYLLABLES] * (NUM_CLEAN_DOCS // len(SYLLABLES))
    texts = [generate_text(i, 150, language) for i, language in enumerate(languages)]
    item = generate_text("item", 30)
    bad_texts = [
        None,
        "1234 5678",
        texts[0],
        replace_random_words(texts[3], 0, 2),
        f"{generate_text('host', 100)} {item}",
    ]
    sources = [
        ("books", "web", "web", None)[i % 4]
        for i in range(NUM_CLEAN_DOCS + len(bad_texts))
    ]
    documents = make_documents_table(
        texts + bad_texts, lang=languages + [None] * len(bad_texts), source=sources
    )
    base_dir = tmp_path_factory.mktemp("pipeline")
    data_dir = write_corpus(base_dir / "in", documents, [(0, item)])
    output_dir = str(base_dir / "out")
    return (
        data_dir,
        Output(spark, output_dir),
        rows(corpus_pipeline.run(spark, data_dir, output_dir)),
    )


def test_each_stage_drops_only_expected_documents(finished):
    _, output, _ = finished
    tables = [output.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(table.columns == DOCUMENTS_SCHEMA.names for table in tables)
    ids_by_stage = [[doc_id for (doc_id,) in rows(table, "doc_id")] for table in tables]
    assert ids_by_stage[:3] == [
        [*range(NUM_CLEAN_DOCS), *bad_ids] for bad_ids in ([62, 63, 64], [64], [])
    ]
    assert set(Counter(ids_by_stage[3]).values()) == {1, 2} and len(
        ids_by_stage[3]
    ) == pytest.approx(1.5 * NUM_CLEAN_DOCS, abs=NUM_CLEAN_DOCS**0.5)


def test_token_store_matches_mixing_output(spark, finished):
    _, output, result = finished
    assert [row[:1] for row in result] == rows(output.read("mixing"), "doc_id")
    assert [row[1] for row in result] == list(
        accumulate((row[2] for row in result[:-1]), initial=0)
    )
    tokens_df = read_tokens(spark, output.table("token_store").current())
    assert rows(tokens_df.drop("ids")) == [row[:3] for row in result]


def test_rerun_skips_completed_stages(spark, finished):
    data_dir, output, result = finished
    assert rows(corpus_pipeline.run(spark, data_dir, output.folder)) == result
    assert all(
        len(list(output.table(name).versions())) == 1
        for name, _ in corpus_pipeline.STAGES
    )


def test_settings_change_reruns_affected_and_downstream_stages(
    spark, finished, tmp_path
):
    data_dir, output, _ = finished
    output_dir = shutil.copytree(output.folder, tmp_path / "out")

    def run_and_count_versions(**overrides) -> list[int]:
        corpus_pipeline.run(
            spark, data_dir, str(output_dir), corpus_pipeline.Settings(**overrides)
        )
        return [
            len(list(Output(spark, output_dir).table(name).versions()))
            for name, _ in corpus_pipeline.STAGES
        ]

    tokenizer = tokenizer_file("byte_bpe_50k.json")
    assert run_and_count_versions(tokenizer=tokenizer) == [1, 1, 1, 1, 2]
    assert run_and_count_versions(tokenizer=tokenizer, mixture=Mixture(budget=1.0)) == [
        1,
        1,
        1,
        2,
        3,
    ]


def test_unlabelled_corpus_is_not_silently_dropped(spark, finished, tmp_path):
    texts = [generate_text("new", 80, "bb"), "Совсем другой язык без образца", None]
    data_dir = write_corpus(
        tmp_path / "in", make_documents_table(texts, lang=[None] * 3)
    )
    with pytest.raises(InputError, match="dictionaries"):
        corpus_pipeline.run(spark, data_dir)
    with pytest.warns(UserWarning, match="no document is dropped"):
        retained_df = corpus_pipeline.identified_languages(
            spark, make_documents_df(spark, texts, lang=[None] * 3), data_dir
        )
    assert rows(retained_df, "doc_id") == [(0,), (1,)]

    model_path = str(tmp_path / "model")
    save_dictionaries(
        spark,
        fit_dictionaries(spark.read.parquet(f"{finished[0]}/documents.parquet")),
        model_path,
    )
    result = corpus_pipeline.run(
        spark, data_dir, settings=corpus_pipeline.Settings(dictionaries=model_path)
    )
    assert set(rows(result, "doc_id")) == {(0,)}


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [2, 2, 3, 4, 4, None]),
        ("near_duplicates", [0, 1, 2, 3, 4, None, None]),
        ("decontamination", [0, 1, 2, 2, 4, 4, None, None]),
        ("mixing", [0, 0, 1, 1, *[2] * 4, 3, 3, *[4] * 4, *[None] * 4]),
        ("token_index", [0, 1, 2, 2, 3, 4, 4, None, None]),
    ],
)
def test_stage_handles_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, tmp_path, name, expected
):
    item = generate_text("item", 30)
    texts = [
        None,
        "",
        generate_text(2, 90),
        generate_text(2, 90),
        f"{generate_text(3, 100_000)} {f'{item} ' * 200}",
    ]
    texts += [generate_text(4, 90), generate_text(5, 99), generate_text(6, 90), None]
    labels = [None, *["aa"] * 6, None, None]
    ids = [0, 1, 2, 2, 3, 4, 4, None, None]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, doc_id=ids, lang=labels, source=labels)
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = write_corpus(tmp_path, make_documents_table([]), [(0, item)])
    settings = corpus_pipeline.Settings(mixture=Mixture(budget=2.0))
    result = stage(spark, docs, data_dir, settings)
    assert [doc_id for (doc_id,) in rows(result, "doc_id")] == expected
    assert name == "token_index" or (
        result.columns == docs.columns and set(rows(result)) <= set(rows(docs))
    )
    assert rows(stage(spark, docs.limit(0), data_dir)) == []


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(spark, write_corpus(tmp_path, make_documents_table([])))
        )
        == []
    )


def test_cli_runs_without_library_on_worker_pythonpath(spark, finished, tmp_path):
    data_dir, _, result = finished
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        corpus_pipeline.__file__,
        data_dir,
        str(tmp_path / "out"),
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
    assert rows(Output(spark, tmp_path / "out").read("token_index")) == result
