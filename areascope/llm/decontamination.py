"""Detect benchmark contamination in a training corpus and remove the affected documents.

Each task builds a suffix array over one shard of documents at a time and searches it for the benchmark's suffixes
(`benchmark_search`). The benchmark is broadcast in blocks of bounded size. With a single block, the corpus is never
shuffled. Each additional block costs one more pass, which materializes only the matches, keyed by text hash.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.values import evaluate_once
from areascope.llm.benchmark_search import (
    SEARCH_RESULT_SCHEMA,
    BenchmarkSearch,
    BenchmarkBlock,
)
from areascope.llm.columns import (
    fixed_size_key,
    let,
    pack_row,
    running_sums,
    unpack_row,
)
from areascope.llm.texts import map_texts
from areascope.llm.words import LOWER_CASE_NO_PUNCTUATION_TABLE
from areascope.operators.skew import lookup_join
from areascope.runtime import materialize

SHARD_BYTES = 2 << 20
# Soft limit: a benchmark block ends with the item that exceeds it. A worker needs about 10x this much memory.
BLOCK_CHARS = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Annotate `docs` with the exact `matches` between each text and the benchmark items (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A match spans at least
    `window` words, or the whole of a shorter item, and is not contained in a longer match. It records its `start`
    in the document, its length in `words`, and the first `item_id` (as a string) and `item_start` where it occurs.
    Word offsets are zero-based.

    Also adds `n_words`, the number of matched words (`n_hit`), `longest_match`, the sorted `item_ids` of all
    matching items, and `contaminated`, which is true if there is a match and at least `min_percent` percent of the
    words are matched.

    Null and empty texts have no words in either input. Very long texts are not split and must fit in task memory.
    An item with a null id still matches but is omitted from `item_ids`, and duplicate items count once. Each row of
    `docs` is evaluated independently of its id. Other columns pass through unless they collide with an output
    column. Either input may be empty.
    """
    matches = F.col("matches")
    output_cols = {
        "matches": matches,
        "n_words": F.col("n_words"),
        "n_hit": _count_matched_words(),
        "longest_match": F.coalesce(F.array_max(matches["words"]), F.lit(0)),
        "item_ids": F.sort_array(F.array_distinct("item_ids")),
        "contaminated": _is_contaminated(min_percent),
    }
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return unpack_row(_with_matches(docs, items, window), output_cols)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    items_without_ids = benchmark.select(F.lit(None).cast("string"), "text")
    return (
        _with_matches(docs, items_without_ids, window)
        .filter(~_is_contaminated(min_percent))
        .select("row.*")
    )


def _with_matches(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return each packed `row` with its `n_words`, its sorted `matches` and their `item_ids`."""
    if window < 1:
        raise ValueError("A window holds at least one word.")
    rows = docs.select(pack_row(), fixed_size_key(F.col("text")).alias("key"))
    block_results = []
    for block, is_last in _iter_item_blocks(items):
        broadcast_block = docs.sparkSession.sparkContext.broadcast({"block": block})
        if not is_last:
            matched_rows = _search_block(rows, broadcast_block, window).filter(
                F.size("found.matches") > 0
            )
            block_results.append(
                materialize(matched_rows.select("key", "found").dropDuplicates(["key"]))
            )
            broadcast_block.destroy()
    match_cols = {name: F.col("found")[name] for name in ("matches", "item_ids")}
    if block_results:
        aggs = (
            F.flatten(F.collect_list(values)).alias(name)
            for name, values in match_cols.items()
        )
        prior_matches = materialize(
            reduce(DataFrame.union, block_results).groupBy("key").agg(*aggs)
        )
        rows_with_id = rows.withColumn("row_id", F.monotonically_increasing_id())
        rows = lookup_join(
            rows_with_id, prior_matches, ["key"], "left", spread_by="row_id"
        )
        match_cols = {
            name: F.concat(values, F.coalesce(name, F.array()))
            for name, values in match_cols.items()
        }
        match_cols["matches"] = _drop_nested_matches(match_cols["matches"])
    return (
        _search_block(rows, broadcast_block, window)
        .withColumns(match_cols)
        .select("row", "found.n_words", *match_cols)
    )


def _search_block(rows: DataFrame, block: Broadcast, window: int) -> DataFrame:
    """Search the text of each `row` against one benchmark block and add the result as `found`."""
    search = map_texts(
        partial(_get_cached_search, block, window), SEARCH_RESULT_SCHEMA, SHARD_BYTES
    )
    return rows.withColumn("text", F.col("row.text")).withColumn(
        "found", evaluate_once(search)
    )


def _iter_item_blocks(items: DataFrame) -> Iterator[tuple[BenchmarkBlock, bool]]:
    """Yield at least one `(block, is_last)` pair, fetching items to the driver one partition at a time."""
    block, size = defaultdict(set), 0
    for item_id, text in materialize(
        items.toDF("item_id", "text").dropna(subset="text").distinct()
    ).toLocalIterator():
        if size > BLOCK_CHARS:
            yield block, False
            block, size = defaultdict(set), 0
        normalized = b" ".join(
            text.encode().translate(LOWER_CASE_NO_PUNCTUATION_TABLE).split()
        )
        size += len(item_id or "") + (0 if normalized in block else len(normalized))
        block[normalized] |= {item_id} - {None}
    yield block, True


def _get_cached_search(shared: Broadcast, window: int) -> BenchmarkSearch:
    # Workers reuse broadcast values across tasks, so each worker builds the search only once per block.
    if "search" not in shared.value:
        shared.value["search"] = BenchmarkSearch(shared.value["block"], window)
    return shared.value["search"]


def _drop_nested_matches(matches: Column) -> Column:
    """Sort the matches from multiple blocks and drop any that are contained in another match."""

    def filter_maximal_matches(sorted_matches: Column) -> Column:
        ends = F.transform(
            sorted_matches, lambda match: (match["start"] + match["words"]).cast("int")
        )
        running_max_ends = F.array_prepend(running_sums(ends, F.greatest), 0)
        return let(
            running_max_ends,
            lambda max_ends: F.filter(
                sorted_matches, lambda _, i: max_ends[i + 1] > max_ends[i]
            ),
        )

    keyed = F.transform(
        matches,
        lambda match: F.struct(match["start"], -match["words"], match.alias("match")),
    )
    return let(F.sort_array(keyed)["match"], filter_maximal_matches)


def _count_matched_words() -> Column:
    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["words"])
        new_words = end - F.greatest(acc["end"], match["start"])
        return F.struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    return F.aggregate(
        "matches", F.expr("struct(0L AS words, 0L AS end)"), accumulate_coverage
    )["words"]


def _is_contaminated(min_percent: int) -> Column:
    return (F.size("matches") > 0) & (
        100 * _count_matched_words() >= min_percent * F.col("n_words")
    )
