"""Read CSV files of any size with multiline quoted fields as numbered records.

A task that starts mid-file cannot know whether it is inside quotes, so Spark's built-in reader uses a single task
per file. This reader evaluates every byte range for both initial quote states. Chaining the results in offset
order then resolves each range's actual initial state and the number of preceding records.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from areascope.operators.skew import lookup_join
from areascope.runtime import materialize, materialize_as_parquet
from areascope.sources.tables import InputError
from areascope.sources.text_files import RANGE_KEYS, scan_ranges, strip_trailing_cr

# Without this limit, two stray quotes far apart would pull all the lines between them into one task.
MAX_RECORD_BYTES = 64 << 20

# Memory overhead per line during record assembly.
_BYTES_PER_LINE = 64
# Maps each state's column name to whether it starts inside quotes.
_QUOTE_STATES = {"if_outside": False, "if_inside": True}
_OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}\z'


def read_records(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read files like `read_lines`, but return a whole CSV record per `line`, preserving quoted line breaks.

    Only a leading quote opens a quoted field, so the quote in `5" disk` is literal. Empty lines are kept only inside
    quotes. Raises `InputError` for an unclosed quote or a multiline record larger than `MAX_RECORD_BYTES`.
    """
    lines = materialize_as_parquet(
        _evaluate_quote_states(scan_ranges(spark, path, pattern))
    )
    joined = lookup_join(
        lines,
        materialize(_resolve_range_start_states(lines)),
        RANGE_KEYS,
        "inner",
        spread_by="id",
        size="lines",
    )
    resolved = joined.withColumn(
        "actual", F.expr("if(starts_inside, if_inside, if_outside)")
    ).select("*", "actual.*")
    line = F.col("line")
    ends_in_quotes = F.col("goes_on")
    numbered = resolved.filter(ends_in_quotes | ~_is_blank(line)).withColumns(
        {
            "line_no": F.col("before")
            + F.col("closed")
            - (~ends_in_quotes).cast("int"),
            "line": F.when(ends_in_quotes, line).otherwise(strip_trailing_cr(line)),
        }
    )

    is_multiline = F.col("continues") | ends_in_quotes
    lines_by_record = numbered.filter(is_multiline).groupBy("uri", "line_no")
    _require_closed_quotes(lines_by_record)
    sorted_lines = F.sort_array(F.collect_list(F.struct("offset", "id", "line")))
    multiline_records = lines_by_record.agg(
        F.array_join(sorted_lines["line"], "\n").alias("line")
    )
    return (
        numbered.filter(~is_multiline)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )


def _evaluate_quote_states(raw_lines: DataFrame) -> DataFrame:
    """Evaluate each line for both initial quote states of its byte range.

    Each result holds whether the line starts inside quotes (`continues`), whether it ends inside quotes
    (`goes_on`), and the running count of completed records in the range (`closed`).
    """
    line = F.col("line")
    range_window = Window.partitionBy(*RANGE_KEYS).orderBy("id")

    def ends_in_quotes(starts_inside: bool) -> Column:
        text = F.concat(F.lit('"'), line) if starts_inside else line
        return F.when(line.contains('"'), text.rlike(_ENDS_INSIDE_QUOTES)).otherwise(
            starts_inside
        )

    def build_state_struct(state: str) -> Column:
        return F.struct(
            F.lag(state, default=_QUOTE_STATES[state])
            .over(range_window)
            .alias("continues"),
            F.col(state).alias("goes_on"),
            F.count_if(~F.col(state) & ~_is_blank(line))
            .over(range_window)
            .alias("closed"),
        ).alias(state)

    end_states = {
        state: ends_in_quotes(starts_inside)
        for state, starts_inside in _QUOTE_STATES.items()
    }
    transitions = raw_lines.withColumns(
        {"id": F.monotonically_increasing_id(), **end_states}
    )
    return _propagate_quote_state(transitions, range_window).select(
        *RANGE_KEYS, "id", "line", *map(build_state_struct, _QUOTE_STATES)
    )


def _resolve_range_start_states(lines: DataFrame) -> DataFrame:
    """Return each range's line count, initial quote state and number of records completed before it."""
    transitions = lines.groupBy(*RANGE_KEYS).agg(
        F.count("*").alias("lines"),
        *(F.max_by(f"{state}.goes_on", "id").alias(state) for state in _QUOTE_STATES),
        *(F.max(f"{state}.closed").alias(f"closed_{state}") for state in _QUOTE_STATES),
    )
    file_window = Window.partitionBy("uri").orderBy("offset")
    ranges = _propagate_quote_state(transitions, file_window).withColumn(
        "starts_inside", F.lag("if_outside", default=False).over(file_window)
    )
    record_count = F.expr("if(starts_inside, closed_if_inside, closed_if_outside)")
    return ranges.select(
        *RANGE_KEYS,
        "lines",
        "starts_inside",
        (F.sum(record_count).over(file_window) - record_count).alias("before"),
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote transitions into cumulative end states over `window`, for both initial states.

    A transition preserves the state, toggles it, or resets it to a fixed value. The cumulative state is therefore
    the latest reset value (or the initial state if there was no reset) with all subsequent toggles applied.
    """
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    flipped = F.col("flipped")
    with_parity = transitions.withColumn(
        "flipped", F.count_if(if_outside & ~if_inside).over(window) % 2 == 1
    )
    last_reset = F.last(
        F.when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(window)
    end_states = {
        state: F.coalesce("settled", F.lit(starts_inside)) != flipped
        for state, starts_inside in _QUOTE_STATES.items()
    }
    return (
        with_parity.withColumn("settled", last_reset)
        .withColumns(end_states)
        .drop("flipped", "settled")
    )


def _require_closed_quotes(lines_by_record: GroupedData) -> None:
    record_bytes = F.sum(F.octet_length("line") + _BYTES_PER_LINE)
    records = lines_by_record.agg(
        (F.bool_and("goes_on") | (record_bytes > MAX_RECORD_BYTES)).alias("is_open")
    )
    if (
        invalid := records.filter("is_open")
        .agg(F.min(F.struct("uri", "line_no")))
        .first()[0]
    ):
        raise InputError(
            f"A quote in record {invalid.line_no} of {invalid.uri} is not closed, or not within {MAX_RECORD_BYTES:,} bytes"
        )


def _is_blank(line: Column) -> Column:
    return line.isin("", "\r")
