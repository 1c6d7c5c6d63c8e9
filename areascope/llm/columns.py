"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Return `use(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the `row` struct and append the `results` columns, replacing any columns with the same names."""
    row_cols = [
        F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return df.select(*row_cols, *(value.alias(name) for name, value in results.items()))


def fixed_size_key(value: Column) -> Column:
    """Hash a string of any length to a 32-byte join key. Null gets its own key, making joins null-safe."""
    return F.unhex(
        F.sha2(F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("")), 256)
    )


def running_sums(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the prefix sums of an integer array, or an inclusive scan with a custom `combine` function.

    Appending to an array copies it, so the sums are appended in blocks of about sqrt(n) elements.
    """

    def append_sum(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

    def append_block(acc: Column, block: Column) -> Column:
        block_sums = F.aggregate(block, F.array(F.element_at(acc, -1)), append_sum)
        return F.concat(acc, F.slice(block_sums, 2, F.size(block)))

    def scan_in_blocks(values: Column) -> Column:
        step = F.sqrt(F.size(values)).cast("int") + 8
        blocks = F.transform(
            F.sequence(F.lit(0), F.size(values), step),
            lambda i: F.slice(values, i + 1, step),
        )
        return F.slice(
            F.aggregate(blocks, F.array(F.lit(0)).cast("array<int>"), append_block),
            2,
            F.size(values),
        )

    return let(numbers, scan_in_blocks)


def regex_spans(text: Column, kind: str, pattern: str, context: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match is a struct of `kind`, `start`, `end` (0-based code point offsets, end exclusive), `value`, and up
    to `context` characters `before` and `after` it, truncated at adjacent matches. Offsets are prefix sums of the
    match and gap lengths, so the text is scanned twice regardless of the number of matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        end_offsets = running_sums(
            F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            end_offsets,
            lambda end, i: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(context)).alias("before"),
                F.left(gaps[i + 1], F.lit(context)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        )

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0),
        locate_matches,
    )


def kind_rank(kind: Column, kinds: Sequence[str]) -> Column:
    """Return the 1-based position of `kind` in `kinds`."""
    return F.array_position(F.array(*map(F.lit, kinds)), kind)
