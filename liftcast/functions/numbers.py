"""Rounding and summation that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftcast.functions.columns import as_column

TOLERANCE = 1e-9

# Multiplying by 2^27 + 1 splits a double into two halves whose products are exact (Dekker, 1971).
_VELTKAMP_SPLITTER = 134_217_729.0
_MAX_EXACT_INTEGER = 2.0**53


def round_exact(value: Column, decimals: int) -> Column:
    """Round the exact binary value half to even, as Python does: 2.675 gives 2.67 and 0.125 gives 0.12.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead, and give 2.68. Scaling
    can introduce a false tie, so ties are broken using the rounding error of that multiplication.
    ``value`` is evaluated many times: pass a column reference rather than an expensive expression.
    """
    scale = float(10**decimals)
    scaled = value * scale
    split_product = value * _VELTKAMP_SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    tie_correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    return F.when(
        F.abs(scaled) < _MAX_EXACT_INTEGER,
        F.rint(scaled + tie_correction) / scale + 0.0,
    ).otherwise(value)


def round_to_bits(value: Column | str, bits: int) -> Column:
    """Quantise to ``bits`` mantissa bits after the leading one, keeping cardinality low regardless of row count."""
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.abs(value))) - bits)
    return F.coalesce(F.rint(F.try_divide(value, step)) * step, F.lit(0.0))


def to_hundredths(kg: Column | str) -> Column:
    """Convert kilograms to whole hundredths, which sum exactly as doubles in any order (below 9e13 kg)."""
    return F.rint(as_column(kg) * 100)


def to_kg(hundredths: Column | str) -> Column:
    return as_column(hundredths) / 100


def sum_kg(kg: Column | str) -> Column:
    """Sum kilogram values exactly, at a precision of two decimal places."""
    return to_kg(F.sum(to_hundredths(kg)))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of zero with zero to remove floating-point noise."""
    return F.when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)
