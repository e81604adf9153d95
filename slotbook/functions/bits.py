"""Bitsets of small integers (0 to 62) stored in a single long.

``bit_or`` merges bitsets in constant space, with partial aggregation before the shuffle. This makes
collecting the distinct days or half hours of a group of any size an ordinary aggregate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, call_function, expr, length, when

from slotbook.functions.names import as_column


def bit_mask(position: Column | str) -> Column:
    """Return a mask with only the bit at ``position`` set."""
    return call_function("shiftleft", expr("1L"), as_column(position))


def bit_range_mask(first: Column, last: Column) -> Column:
    """Return a mask with the bits from ``first`` to ``last`` set, inclusive."""
    return bit_mask(last) - bit_mask(first) + bit_mask(last)


def has_bit(bits: Column | str, position: Column | str) -> Column:
    """Return whether the bit at ``position`` is set."""
    return as_column(bits).bitwiseAND(bit_mask(position)) != 0


def lowest_bit(bits: Column | str) -> Column:
    """Return the position of the lowest set bit, or null if no bits are set."""
    bits = as_column(bits)
    return when(bits != 0, bit_count(bits.bitwiseAND(-bits) - 1))


def highest_bit(bits: Column | str) -> Column:
    """Return the position of the highest set bit, or null if no bits are set."""
    bits = as_column(bits)
    return when(bits != 0, length(F.bin(bits)) - 1)
