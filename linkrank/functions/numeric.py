"""The PageRank update formula and numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ALPHA = 0.15
"""Default teleport probability. The damping factor is ``1 - alpha``."""

_MANTISSA_BITS = 53


def compute_damped_rank(
    alpha: float, teleport: Column, incoming: Column, dangling_share: Column
) -> Column:
    """Compute a vertex's next rank. ``teleport`` is its teleport weight, usually 1/N."""
    return alpha * teleport + (1.0 - alpha) * (incoming + dangling_share)


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random double in [0, 1) that is stable across task retries."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def order_independent_digest(column: str) -> Column:
    """Aggregate a set of distinct values into a 128-bit digest that is independent of row order."""
    return F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), column)).alias(salt) for salt in "ab")
    )


def non_inlined_literal(value: float) -> Column:
    """Return a double literal that codegen does not inline. Requires an ``id`` column.

    Use this for values that change every iteration. A plain literal is inlined into the generated
    Java code, forcing recompilation and JIT warm-up each time. An array is passed by reference
    instead, and indexing it by a column prevents constant folding.
    """
    literal_sql = f"double('{value!r}')"
    return F.expr(f"array({literal_sql}, {literal_sql})[int(id & 1)]")


def unroll_sql_template(template: str, count: int, separator: str = ", ") -> str:
    """Expand a SQL template for each index ``{i}`` of an array with ``count`` elements.

    Unlike a higher-order function, the unrolled expression supports codegen and can be aggregated.
    """
    return separator.join(template.format(i=index) for index in range(count))
