"""Geohash encoding, as strings for display and as integers for join keys.

A *code* is a geohash's bits prefixed with a sentinel 1 bit. The sentinel distinguishes cells of different
precisions, so taking a prefix is a right shift, and sorting by code clusters nearby positions.
"""

from arborline.functions.sphere import is_valid_position
from arborline.functions.sql import literal

PRECISION = 9
MAX_PRECISION = 12
BITS_PER_CHARACTER = 5
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_MAX_AXIS_BITS = MAX_PRECISION * BITS_PER_CHARACTER // 2
_BASE_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def interleave_bits(high: str, low: str) -> str:
    """Return the Z-order value of two integers from 0 to 2**31 - 1.

    Parsing binary digits as base 4 inserts a zero bit between each pair of bits.
    """
    return f"(CAST(conv(bin({high}), 4, 10) AS bigint) * 2 + CAST(conv(bin({low}), 4, 10) AS bigint))"


def _axis_cell_index(degrees: str, span: int, bits: int) -> str:
    # Dividing before shifting the origin is exact, so a point near a cell boundary is not rounded across it.
    max_precision_index = f"floor({degrees} / {literal(span / 2**_MAX_AXIS_BITS)})"
    return f"shiftright({max_precision_index}, {_MAX_AXIS_BITS - bits}) + {2 ** (bits - 1)}"


def geohash_code(
    latitude: str = "latitude", longitude: str = "longitude", precision: int = PRECISION
) -> str:
    """Return the code of the cell containing a position, or null if the position is missing or out of range."""
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(
            f"a geohash has 1 to {MAX_PRECISION} characters, not {precision}"
        )
    bits = BITS_PER_CHARACTER * precision
    lon_index = _axis_cell_index(longitude, 360, (bits + 1) // 2)
    lat_index = _axis_cell_index(latitude, 180, bits // 2)
    interleaved = (
        interleave_bits(lat_index, lon_index)
        if bits % 2
        else interleave_bits(lon_index, lat_index)
    )
    return f"IF({is_valid_position(latitude, longitude)}, {2**bits}L + {interleaved}, NULL)"


def geohash_prefix(code: str, length: int | str) -> str:
    """Truncate a default-precision code to its first ``length`` characters."""
    return f"shiftright({code}, {BITS_PER_CHARACTER} * ({PRECISION} - ({length})))"


def geohash_to_string(code: str) -> str:
    """Convert a code of any precision to a standard lower-case geohash string."""
    return (
        f"translate(substr(conv({code}, 10, 32), 2), '{_BASE_32_DIGITS}', '{ALPHABET}')"
    )
