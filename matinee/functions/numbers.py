"""Exact integer arithmetic and deterministic random numbers.

Random numbers are derived by hashing row values, so they are stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when, xxhash64

_DOUBLE_STEPS = 2**53


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def rounded_fraction(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two counts, rounding half up without floating-point error. Return null if ``denominator`` is 0."""
    scale = 10**digits
    scaled_ratio = integer_divide(
        numerator.cast("decimal(20,0)") * (2 * scale) + denominator, denominator * 2
    )
    return when(denominator > 0, scaled_ratio / scale)


def seeded_randint(bound: Column | int, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom integer in [0, ``bound``), determined by ``seed`` and ``key_cols``."""
    return pmod(xxhash64(lit(seed), *key_cols), lit(bound))


def seeded_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1), determined by ``seed`` and ``key_cols``."""
    return seeded_randint(_DOUBLE_STEPS, seed, *key_cols) / _DOUBLE_STEPS
