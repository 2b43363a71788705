"""Modular arithmetic on bigint columns, for order-sensitive checksums.

A fold ``acc = (acc * m + c) mod p`` over an ordered sequence is a chain of
affine maps, so the value after ``k`` terms has the closed form

    acc_k = m^k * (seed + sum_{i<=k} c_i * m^-i)   (mod p)

which turns the sequential fold into a running sum plus two modular powers.
``mod_pow`` evaluates ``base^exp mod p`` for a column exponent by binary
exponentiation inside the JVM; every intermediate product stays below
``p^2``, which fits a bigint for any ``p`` below 3.03e9.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPONENT_BITS = 48


def mod_pow(base: int, exp: Column, modulus: int, bits: int = EXPONENT_BITS) -> Column:
    """``base ** exp % modulus`` for a non-negative bigint column ``exp``."""
    # One entry per exponent bit j: the bit mask 2^j and base^(2^j) mod p.
    table = F.array(
        *[
            F.struct(
                F.lit(1 << j).cast("long").alias("mask"),
                F.lit(pow(base, 1 << j, modulus)).cast("long").alias("square"),
            )
            for j in range(bits)
        ]
    )

    def step(acc: Column, entry: Column) -> Column:
        bit_set = exp.bitwiseAND(entry["mask"]) != F.lit(0)
        return F.when(bit_set, (acc * entry["square"]) % F.lit(modulus)).otherwise(acc)

    return F.aggregate(table, F.lit(1).cast("long"), step)


def mod_inverse(value: int, modulus: int) -> int:
    """Multiplicative inverse of ``value`` modulo a prime ``modulus``."""
    return pow(value, modulus - 2, modulus)
