"""Deterministic random numbers derived by hashing a row key.

Spark's ``rand`` depends on partitioning and changes when a failed task is retried on reordered
input. These draws depend only on their arguments: a key column and a salt, made up of a seed and
labels that identify the draw.
"""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnscope.functions.terms import bin_number, literal, quoted

# Larger counts have a probability below the resolution of `uniform`.
_MAX_POISSON_COUNT = 17


def random_int64(key: str, *salt: str | int) -> str:
    """Return SQL for a random 64-bit integer; distinct integer keys get distinct values."""
    return f"xxhash64({literal('/'.join(map(str, salt)))}, {quoted(key)})"


def random_index(count: int, key: str, *salt: str | int) -> str:
    """Return SQL for a uniformly distributed integer from 0 to ``count - 1``."""
    return f"int(pmod({random_int64(key, *salt)}, {count}))"


def _uniform(key: str, *salt: str | int) -> str:
    return f"((shiftrightunsigned({random_int64(key, *salt)}, 12) + 0.5D) / {literal(2.0**52)})"


def uniform(key: str, *salt: str | int) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return F.expr(_uniform(key, *salt))


def normal(key: str, *salt: str | int) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(key, *salt, "radius")))
    return radius * F.cos(math.tau * uniform(key, *salt, "angle"))


def bootstrap_count(key: str, *salt: str | int) -> Column:
    """Return how many times the row occurs in a bootstrap sample, drawn from Poisson(1)."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    return (
        F.expr(bin_number(_uniform(key, *salt), itertools.accumulate(probabilities)))
        - 1
    )
