"""Bit position of a visitor in an hourly visitor bitmap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the bitmap visitor count: 2^29 bits (64 MiB per window) and multiplier 61.
DEFAULT_BITS = 1 << 29
DEFAULT_SEED = 61


# Decimal digits of the largest 64-bit magnitude.
_MAX_DIGITS = 19
_MIN_LONG = -(1 << 63)


def _text_hash(text: str, bits: int, seed: int) -> int:
    h = 0
    for ch in text:
        h = (h * seed + ord(ch)) % bits
    return h


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _long_array(values) -> Column:
    """A constant BIGINT array, written as one SQL literal (one call, folded at planning)."""
    return F.expr("array(" + ", ".join(f"{int(v)}L" for v in values) + ")")


def bit_offset(user_id: Column, bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> Column:
    """Offset of a user in a ``bits``-bit bitmap: a polynomial string hash of the id's text.

    Starting from ``h = 0``, every character ``c`` of the decimal text of ``user_id`` (a
    64-bit number, so ``007`` hashes as ``7``) gives ``h = h * seed + code(c)``; the offset is
    ``h mod bits``. Because ``bits`` is a power of two, reducing modulo ``bits`` at any step
    equals reducing once at the end of a wrapping 64-bit computation.

    The hash is linear in the character codes, so it is computed from the number itself:
    the digit ``j`` places from the right adds ``(48 + digit) * seed^j``, and a minus sign
    adds ``45 * seed^n`` for ``n`` digits. Digits are taken three at a time, each group's
    contribution read from a 1000-entry table, so the expression stays small.
    """
    if bits <= 0 or bits & (bits - 1):
        raise ValueError(f"bits must be a power of two, got {bits}")
    if seed <= 0 or 64 * 0x7F * bits >= 1 << 63:
        raise ValueError("the hash terms must fit in a signed 64-bit integer")
    u = user_id.cast("bigint")
    magnitude = F.abs(F.when(u != F.lit(_MIN_LONG), u))
    # Digit part of a three-digit group (as if zero-padded): sum of digit * seed^i.
    group_table = _long_array(
        sum(int(ch) * pow(seed, i, bits) for i, ch in enumerate(reversed(f"{g:03d}"))) % bits for g in range(1000)
    )
    # Character-code base of n digits: sum of 48 * seed^j for j < n; and the sign term.
    base_table = _long_array(sum(48 * pow(seed, j, bits) for j in range(n)) % bits for n in range(_MAX_DIGITS + 2))
    sign_table = _long_array(45 * pow(seed, n, bits) % bits for n in range(_MAX_DIGITS + 2))
    n_digits = F.length(magnitude.cast("string"))
    h = F.element_at(base_table, n_digits + 1)
    for k in range(7):
        group = F.pmod(F.call_function("div", magnitude, _long(1000**k)), _long(1000))
        h = h + F.element_at(group_table, (group + 1).cast("int")) * _long(pow(seed, 3 * k, bits))
    h = h + F.when(u < 0, F.element_at(sign_table, n_digits + 1)).otherwise(_long(0))
    result = F.pmod(h, _long(bits))
    # The one id whose magnitude does not fit in 64 bits gets its precomputed offset.
    return F.when(u == F.lit(_MIN_LONG), _long(_text_hash(str(_MIN_LONG), bits, seed))).otherwise(result)
