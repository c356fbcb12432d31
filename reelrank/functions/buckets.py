"""Repeatable hash buckets for splitting ratings.

The bucket depends only on the (user, movie) pair and a seed, so every
repeat of a pair lands on the same side and the split does not depend on how
the data is partitioned or ordered. The arithmetic is a Lehmer-style
multiplicative hash modulo the prime 2^31 - 1; every product fits in 64 bits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus and multipliers of the keyed split: the prime 2^31 - 1, the
# multipliers 48271 (user), 69621 (movie) and 16807 (final mixing step).
MODULUS = 2147483647
USER_MULTIPLIER = 48271
MOVIE_MULTIPLIER = 69621
MIX_MULTIPLIER = 16807


def keyed_bucket(user: Column, movie: Column, seed: int, buckets: int = 100) -> Column:
    """Bucket in [0, buckets) of a (user, movie) pair, as INT."""
    p = F.lit(MODULUS).cast("bigint")
    raw = user.cast("bigint") * USER_MULTIPLIER + movie.cast("bigint") * MOVIE_MULTIPLIER + F.lit(seed).cast("bigint")
    h = ((raw % p) + p) % p
    mixed = ((h * h) % p) * MIX_MULTIPLIER % p
    return (mixed % buckets).cast("int")
