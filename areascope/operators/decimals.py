"""Exact means of arbitrary-precision decimal strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LIMB_DIGITS = 18
_LIMB_BASE = f"{10**_LIMB_DIGITS}BD"
_WIDE_DECIMAL = "decimal(38, 0)"


def means_to_cents(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Average the non-null `amount_col` strings per key, rounding half to even to two places; null if there are none.

    Amounts are scaled to thousandths and split into 18-digit limbs, which are summed by position. A typical
    amount fits in one limb. No digits are lost, so ties are detected exactly and row order does not matter.
    """
    by_position = _split_into_limbs(df, keys, amount_col).groupBy(*keys, "place")
    limb_sums = by_position.agg(
        F.sum("limb").alias("total"), F.count("limb").alias("n")
    )
    limbs = F.expr(
        "sort_array(collect_list(struct(place, total)) FILTER (WHERE n > 0)) AS limbs"
    )
    groups = limb_sums.groupBy(*keys).agg(
        limbs, F.expr("10 * nullif(max(n), 0) AS per_cent")
    )
    # Limbs at negative positions contribute only a carry of whole thousandths and a flag for a non-zero remainder.
    fraction = f"""aggregate(
        filter(limbs, limb -> limb.place < 0),
        struct(cast(0 AS {_WIDE_DECIMAL}) AS carry, false AS inexact),
        (below, limb) -> struct(
            cast((below.carry + limb.total - pmod(below.carry + limb.total, {_LIMB_BASE})) div {_LIMB_BASE} AS {_WIDE_DECIMAL}) AS carry,
            below.inexact OR pmod(below.carry + limb.total, {_LIMB_BASE}) != 0 AS inexact))"""
    integer_limbs = "reverse(filter(limbs, limb -> limb.place >= 0))"
    append_limb = f"(sum, limb) -> try_add(try_multiply(sum, {_LIMB_BASE}), limb.total)"
    totals = groups.selectExpr(
        *keys,
        "per_cent",
        f"{fraction} AS fraction",
        f"aggregate({integer_limbs}, cast(0 AS {_WIDE_DECIMAL}), {append_limb}) AS exact",
        f"aggregate({integer_limbs}, 0D, (sum, limb) -> sum * {_LIMB_BASE} + limb.total) AS rough",
    ).withColumn("exact", F.expr("try_add(exact, fraction.carry)"))
    remainder = "pmod(exact, per_cent)"
    is_odd = "pmod(exact, 2 * per_cent) >= per_cent"
    rounds_up = f"2 * {remainder} > per_cent OR 2 * {remainder} = per_cent AND (fraction.inexact OR {is_odd})"
    rounded = f"try_divide(try_add(exact, if({rounds_up}, per_cent, 0) - {remainder}), 100 * per_cent)"
    # Fall back to the approximate mean on decimal overflow: a double that large cannot represent cents anyway.
    return totals.selectExpr(
        *keys, f"coalesce(double({rounded}), rough / (100 * per_cent)) AS {amount_col}"
    )


def _split_into_limbs(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Return one row per signed `limb`. `place` 0 is the lowest limb of whole thousandths; a null amount keeps one row."""
    signed = df.selectExpr(
        *keys,
        f"startswith({amount_col}, '-') AS negative",
        f"ltrim('-', {amount_col}) AS digits",
    )
    parts = signed.selectExpr(
        *keys,
        "negative",
        "split_part(digits, '.', 1) || rpad(split_part(digits, '.', 2), 3, '0') AS whole",
        "substr(split_part(digits, '.', 2), 4) AS fraction",
    )
    width = _LIMB_DIGITS
    positions = f"sequence(-int(ceil(length(fraction) / {width})), int(ceil(length(whole) / {width})) - 1)"
    digits = f"""if(place < 0,
        rpad(substr(fraction, (-place - 1) * {width} + 1, {width}), {width}, '0'),
        right(left(whole, length(whole) - place * {width}), {width}))"""
    exploded = parts.selectExpr("*", f"explode_outer({positions}) AS place")
    return exploded.selectExpr(
        *keys,
        "place",
        f"cast(if(negative, -1, 1) * bigint({digits}) AS decimal(26, 0)) AS limb",
    )
