"""Test every operator with empty tables, nulls in all columns, and conflicting column names."""

import pickle

import pytest
from pyspark import SparkContext

from areascope.llm.decontamination import find_contamination, remove_contaminated
from areascope.llm.host_quality import judge_by_host
from areascope.llm.jaccard_join import drop_near_duplicates, similar_groups
from areascope.llm.language_id import (
    fit_dictionaries,
    identify_language,
    keep_identified,
)
from areascope.llm.mixing import mix_ledger, mix_sources
from areascope.llm.periodic_runs import find_runs
from areascope.llm.pii import find_personal_data
from areascope.llm.queries import ALIGNED_TOKENIZERS, write_and_verify_tokens
from areascope.llm.secret_scan import scan_secrets
from areascope.llm.suffix_dedup import remove_repeats
from areascope.llm.token_alignment import align_tokens, score_links
from areascope.llm.tokenizing import tokenizer_file
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns
from tests.support import run_concurrently


def benchmark(docs):
    items = [(1, generate_text(1, 20)), (None, None)]
    return with_conflicting_columns(
        docs.sparkSession.createDataFrame(items, "item_id bigint, text string")
    )


REPORT_OPERATORS = {
    "judge_by_host": judge_by_host,
    "find_personal_data": lambda docs: find_personal_data(docs).documents,
    "scan_secrets": scan_secrets,
    "similar_groups": similar_groups,
    "mix_ledger": mix_ledger,
    "write_tokens": write_and_verify_tokens,
    "score_links": lambda docs: score_links(
        align_tokens(docs, *map(tokenizer_file, ALIGNED_TOKENIZERS))
    ),
}
ANNOTATION_OPERATORS = {
    "remove_repeats": remove_repeats,
    "find_runs": find_runs,
    "find_contamination": lambda docs: find_contamination(docs, benchmark(docs)),
    "identify_language": lambda docs: identify_language(docs, fit_dictionaries(docs)),
}
FILTER_OPERATORS = {
    "keep_identified": lambda docs: keep_identified(docs, fit_dictionaries(docs)),
    "drop_near_duplicates": drop_near_duplicates,
    "remove_contaminated": lambda docs: remove_contaminated(docs, benchmark(docs)),
    "mix_sources": mix_sources,
}
OPERATORS = REPORT_OPERATORS | ANNOTATION_OPERATORS | FILTER_OPERATORS
JVM_ONLY_OPERATORS = "find_personal_data", "scan_secrets", "mix_ledger", "mix_sources"


def to_sorted_rows(table) -> list[str]:
    return sorted(map(repr, table.to_pylist()))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        None,
        None,
        "",
        generate_text(1, 90),
        generate_text(2, 90),
        generate_text(2, 90),
        generate_text(3, 90),
        generate_text(4, 90),
    ]
    ids = [None, 0, 1, 2, 3, 3, 3, None]
    labels = [None, None, *["aa"] * 5, None]
    return make_documents_df(spark, texts, doc_id=ids, lang=labels, source=labels)


@pytest.fixture(scope="module")
def results(request, docs):
    def run_operator(name: str) -> list:
        return [
            OPERATORS[name](df).toArrow()
            for df in (docs, with_conflicting_columns(docs), docs.limit(0))
        ]

    def validate_and_broadcast(sc, value):
        assert b"areascope" not in pickle.dumps(
            value
        ), "Executors may have no copy of the package."
        return original_broadcast(sc, value)

    original_broadcast = SparkContext.broadcast
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkContext, "broadcast", validate_and_broadcast)
        yield from run_concurrently(request, run_operator)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(results, name):
    baseline, _, empty = results[name].result()
    assert (empty.num_rows, empty.column_names) == (0, baseline.column_names)


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(results, docs, name):
    baseline, with_extras, _ = results[name].result()
    assert to_sorted_rows(with_extras.select(baseline.column_names)) == to_sorted_rows(
        baseline
    )
    assert name in FILTER_OPERATORS or to_sorted_rows(
        baseline.select(["doc_id"])
    ) == to_sorted_rows(docs.select("doc_id").toArrow())
    extras = [
        column
        for column in with_conflicting_columns(docs).columns
        if column.lower() not in baseline.column_names
    ]
    passthrough = with_extras.drop_columns(baseline.column_names).to_pydict()
    assert passthrough == (
        {}
        if name in REPORT_OPERATORS
        else dict.fromkeys(extras, ["extra"] * baseline.num_rows)
    )


@pytest.mark.parametrize("name", JVM_ONLY_OPERATORS)
def test_no_python_runs_on_executors(docs, monkeypatch, capsys, name):
    original_checkpoint = type(docs).checkpoint
    monkeypatch.setattr(
        type(docs), "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    OPERATORS[name](docs).explain()
    plans = capsys.readouterr().out
    assert not [
        node
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
        if node in plans
    ]
