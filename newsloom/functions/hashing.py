"""64-bit token hashing, bit distances and bit bands of fingerprints.

Spark runs with ANSI arithmetic, where a 64-bit multiply that wraps raises
an error. The token hash therefore keeps its 64-bit state as two 32-bit
halves in ``bigint`` columns: every product and carry stays below 2^53, so
the fold is exact and never overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier of the token hash (the same as Java's string hash family uses).
HASH_MULTIPLIER = 1000003
_MASK32 = 0xFFFFFFFF


def utf16_units(text: Column) -> Column:
    """The UTF-16 code units of a string, as an int array."""
    hexs = F.hex(F.encode(text, "UTF-16BE"))
    n = (F.length(hexs) / 4).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.conv(F.substr(hexs, i * 4 + 1, F.lit(4)), 16, 10).cast("int"))


def token_hash(token: Column) -> Column:
    """The SimHash token hash as a signed 64-bit pattern.

    Over the code units u1..un: x = u1 * 128; for each unit u, x = ((x *
    1000003) XOR u) mod 2^64; finally x XOR n. Null and empty give 0.
    """
    units = utf16_units(token)
    mask = F.lit(_MASK32).cast("bigint")
    first = F.element_at(units, 1).cast("bigint") * F.lit(128)
    start = F.struct(F.shiftright(first, 32).alias("hi"), first.bitwiseAND(mask).alias("lo"))

    def step(state, unit):
        low_product = state["lo"] * F.lit(HASH_MULTIPLIER)
        hi = (state["hi"] * F.lit(HASH_MULTIPLIER) + F.shiftright(low_product, 32)).bitwiseAND(mask)
        lo = low_product.bitwiseAND(mask).bitwiseXOR(unit.cast("bigint"))
        return F.struct(hi.alias("hi"), lo.alias("lo"))

    def finish(state):
        lo = state["lo"].bitwiseXOR(F.size(units).cast("bigint"))
        return F.shiftleft(state["hi"], 32).bitwiseOR(lo)

    return F.when(F.coalesce(F.length(token), F.lit(0)) == 0, F.lit(0).cast("bigint")) \
        .otherwise(F.aggregate(units, start, step, finish))


def bit_distance(a: Column, b: Column) -> Column:
    """Number of differing bits of two 64-bit values; null if either is null."""
    return F.bit_count(a.bitwiseXOR(b)).cast("int")


def parse_hex64(hex_text: Column) -> Column:
    """An unsigned 64-bit hex string (either case, leading zeros optional) as a
    signed bit pattern; null when it is not 1 to 16 hex digits."""
    ok = hex_text.rlike("^[0-9a-fA-F]{1,16}$")
    return F.when(ok, F.conv(hex_text, 16, -10).cast("bigint"))


def band_layout(max_distance: int, width: int = 64) -> list[tuple[int, int]]:
    """(offset, bits) of ``max_distance + 1`` bands covering all ``width`` bits,
    band 0 the least significant; widths differ by at most one."""
    n = max_distance + 1
    base, extra = divmod(width, n)
    out, offset = [], 0
    for i in range(n):
        bits = base + (1 if i < extra else 0)
        out.append((offset, bits))
        offset += bits
    return out


def band_values(fingerprint: Column, max_distance: int) -> Column:
    """Array of the fingerprint's band values, band 0 first, as unsigned numbers."""
    vals = []
    for offset, bits in band_layout(max_distance):
        mask = F.lit((1 << bits) - 1).cast("bigint") if bits < 64 else F.lit(-1).cast("bigint")
        v = F.shiftrightunsigned(fingerprint, offset).bitwiseAND(mask)
        vals.append(v.cast("int") if bits <= 31 else v)
    return F.array(*vals)
