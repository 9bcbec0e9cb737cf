"""Seeded pseudo-random numbers as pure column expressions.

``uniform(seed, tag, a, b)`` reads the first 8 hex digits of the MD5 digest of
the text ``"seed:tag:a:b"`` as an unsigned integer and divides it by 2^32, so a
value in [0, 1) depends only on its arguments: never on partitioning, row
order, or which other rows exist. Splits, initial factors and samples all use
it, and it runs inside the JVM (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default seed of every hashed draw.
DEFAULT_SEED = 42

_TWO_POW_32 = 4294967296.0


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def uniform(tag, a, b, seed: int = DEFAULT_SEED) -> Column:
    """Uniform [0, 1) draw keyed by ``(seed, tag, a, b)``; ``a`` and ``b`` are integers."""
    text = F.concat_ws(":", F.lit(str(seed)), _col(tag), _col(a).cast("string"), _col(b).cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def hashed_vector(side: str, id_col, rank: int, seed: int = DEFAULT_SEED) -> Column:
    """Vector of ``rank`` draws ``uniform(side, id, k)`` for k = 0 .. rank - 1.

    Written as one expression per position (no lambda), so it compiles into
    the surrounding generated code.
    """
    if rank < 1:
        raise ValueError("rank must be at least 1")
    return F.array(*[uniform(side, id_col, k, seed) for k in range(rank)])
