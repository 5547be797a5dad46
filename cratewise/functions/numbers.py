"""Numeric parsing, formatting and safe arithmetic. These never raise on invalid data, regardless of ANSI mode."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratewise.functions.text import SPACE_PATTERN, WHITESPACE

# Differences below this threshold are treated as floating-point error.
ZERO_TOLERANCE = 1e-9

SUBTOTAL_PARTS = ("whole", "millionths", "finer")

_PLAIN_NUMBER_PATTERN = r"^-?\d{1,18}\.?\d*\z"
_ANY_NUMBER_PATTERN = rf"^{SPACE_PATTERN}*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{SPACE_PATTERN}*+\z"


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, ignoring padding. Return null for anything else.

    A direct cast would also accept ``NaN``, ``Infinity``, ``3d`` and hexadecimal, and would incur exception overhead
    on other invalid input. Most values are plain decimals, so the full pattern is only used as a fallback.
    """
    parsed = F.btrim(text, F.lit(WHITESPACE)).cast("double")
    finite = F.nanvl(
        parsed % math.inf, F.lit(None)
    )  # x % inf is x, or NaN if x overflowed to infinity
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.cast("double")).when(
        text.rlike(_ANY_NUMBER_PATTERN), finite
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return F.transform(F.array(value), func)[0]


def _significant_digits(magnitude: Column) -> Column:
    """Return a struct with at least 18 significant ``digits`` of a positive double and its base-10 ``exponent``.

    Java formats the trailing digits of large integers inaccurately, so those are computed from the binary representation.
    """
    half_exponent = F.floor(F.log2(magnitude) / 2).cast("int") - 27
    factor = F.pow(2.0, half_exponent).cast("long").cast("decimal(12,0)")
    int_digits = (
        (magnitude / F.pow(4.0, half_exponent)).cast("long").cast("decimal(19,0)")
        * factor
        * factor
    ).cast("string")
    exact = F.array(
        F.concat(int_digits, F.lit("00")), (F.length(int_digits) - 1).cast("string")
    )
    formatted = F.split(F.replace(F.format_string("%.17e", magnitude), F.lit(".")), "e")
    parts = F.when((magnitude >= 2.0**54) & (magnitude < 1e37), exact).otherwise(
        formatted
    )
    return _evaluate_once(
        parts,
        lambda pair: F.struct(
            pair[0].alias("digits"), pair[1].cast("int").alias("exponent")
        ),
    )


def _format_scientific(magnitude: Column) -> Column:
    """Format a positive double in the shortest scientific notation that round-trips, preferring the nearest value."""

    def find_shortest(number: Column) -> Column:
        def get_rounding_candidates(precision: Column) -> Column:
            """Return the number rounded down and up to this precision, nearest first, with ties to even."""
            floor = F.left(number.digits, precision).cast("long")
            rest = F.substr(number.digits, precision + 1)
            round_up = F.when(rest.rlike("^50*$"), floor % 2).otherwise(
                (rest > "5").cast("long")
            )
            exponent = number.exponent - precision + 1
            return F.transform(
                F.array(floor + round_up, floor + 1 - round_up),
                lambda digits: F.array(digits, exponent),
            )

        candidates = F.flatten(
            F.transform(F.sequence(F.lit(1), F.lit(17)), get_rounding_candidates)
        ).cast("array<array<string>>")
        return F.get(
            F.filter(
                candidates,
                lambda pair: F.array_join(pair, "e").cast("double") == magnitude,
            ),
            0,
        )

    def format_candidate(pair: Column) -> Column:
        mantissa = F.regexp_replace(
            F.regexp_replace(pair[0], "0+$", ""), r"^(\d)(?=\d)", "$1."
        )
        return F.format_string(
            "%se%+03d", mantissa, pair[1].cast("int") + F.length(pair[0]) - 1
        )

    return _evaluate_once(
        _evaluate_once(_significant_digits(magnitude), find_shortest), format_candidate
    )


def format_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips: ``2.0``, ``10000000.0``, ``0.0001``, ``5e-05``.

    Magnitudes in [1e-4, 1e16) use fixed-point notation. Spark's cast only does so in [1e-3, 1e7),
    and can emit more digits than necessary far outside that range.
    """
    magnitude = F.abs(number)
    fixed_point = F.regexp_replace(
        number.cast("decimal(38,20)").cast("string"), r"(?<!\.)0++$", ""
    )
    return (
        F.when(
            (magnitude == 0)
            | ((magnitude >= 1e-3) & (magnitude < 1e7))
            | ~(magnitude < math.inf),
            number.cast("string"),
        )
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .when(
            magnitude > 0,
            F.concat(
                F.when(number < 0, "-").otherwise(""), _format_scientific(magnitude)
            ),
        )
    )


def _split_amount(amount: Column | str) -> list[Column]:
    """Split an amount into whole cases, millionths and a residual. Integer-valued doubles sum exactly in any order."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    whole = F.rint(amount)
    millionths = F.rint((amount - whole) * 1e6)
    residual = amount - whole - millionths / 1e6
    # Discard residuals below the amount's floating-point precision; they are only binary representation error.
    return [
        whole,
        millionths,
        residual
        * (F.abs(residual) > F.abs(amount) * sys.float_info.epsilon).cast("double"),
    ]


def _combine_and_round(whole: Column, millionths: Column, residual: Column) -> Column:
    return F.round(whole + (millionths / 1e6 + residual), 6)


def total(amount: Column | str) -> Column:
    """Return a group's signed sum rounded to six decimals, without rounding drift from row count or order.

    Offsetting amounts sum to exactly 0. Above 9e15 cases, accuracy is limited to double precision.
    """
    return _combine_and_round(*map(F.sum, _split_amount(amount)))


def subtotal(amount: Column | str) -> Column:
    """Aggregate amounts into an unrounded partial ``total`` that can be stored and merged."""
    return F.struct(
        *(
            F.sum(part).alias(name)
            for name, part in zip(SUBTOTAL_PARTS, _split_amount(amount))
        )
    )


def merge_subtotals(column: str) -> Column:
    """Aggregate subtotal structs into a single subtotal."""
    return F.struct(*(F.sum(f"{column}.{name}").alias(name) for name in SUBTOTAL_PARTS))


def finalize_subtotal(parts: Column) -> Column:
    """Convert a subtotal struct to a rounded total."""
    return _combine_and_round(*(parts[name] for name in SUBTOTAL_PARTS))


def snap_to_zero(number: Column) -> Column:
    """Replace magnitudes below ``ZERO_TOLERANCE`` with 0, preserving nulls."""
    return F.when(F.abs(number) < ZERO_TOLERANCE, 0.0).otherwise(number)


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(F.abs(number) < math.inf, number).otherwise(0.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if it is undefined."""
    return finite_or_zero(F.try_divide(numerator, denominator))


def clip_lower(number: Column, bound: Column | float) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return F.when(number < bound, bound).otherwise(number)


def clip_upper(number: Column, bound: Column | float) -> Column:
    """Clip values to an upper bound. Unlike ``least``, this preserves nulls."""
    return F.when(number > bound, bound).otherwise(number)


def log_volume(amount: Column) -> Column:
    """Return ln(1 + amount), treating negative amounts (net returns) as 0."""
    return F.log1p(clip_lower(amount, 0.0))


def channel_shares(
    retail: Column, warehouse: Column, transfers: Column
) -> tuple[Column, Column]:
    """Return the signed warehouse and transfer shares of gross volume, adding 1 to the denominator to keep it positive."""
    gross_volume = F.abs(retail) + F.abs(warehouse) + F.abs(transfers) + 1.0
    return warehouse / gross_volume, transfers / gross_volume
