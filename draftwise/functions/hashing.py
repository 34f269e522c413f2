"""Reproducible pseudo-random order keys.

Ordering by an md5 of ``seed:...:gameid`` gives a shuffle that is the same on
every engine, under any partitioning and after any task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_order_key(seed, *parts) -> Column:
    """Lower-case hex md5 of the text ``seed:part1:part2...``."""
    cols = [F.lit(str(seed))]
    for p in parts:
        cols.append(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"))
    return F.md5(F.concat_ws(":", *cols))


def hex_prefix_bucket(key: Column, digits: int) -> Column:
    """The first ``digits`` hex digits of ``key`` as a number; order-preserving."""
    return F.conv(F.substring(key, 1, digits), 16, 10).cast("bigint")


def unit_uniform(*parts) -> Column:
    """A number in [0, 1) from a hash of ``parts``; the same on every run."""
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
