"""Geohash encoding for latitude and longitude columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, getbit, least, lit, substring, when

from tidemill.functions.columns import ColumnOrName, add_up, column

# Standard geohash base32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash(latitude: ColumnOrName, longitude: ColumnOrName, precision: int) -> Column:
    """Encode coordinates as a geohash of 1 to 12 characters, or null if they are missing or out of range.

    A coordinate on a cell boundary belongs to the northern or eastern cell.
    """
    if not 1 <= precision <= 12:
        raise ValueError("a geohash has 1 to 12 characters")
    latitude = column(latitude)
    longitude = column(longitude)
    bits_per_axis = (5 * precision + 1) // 2
    cell_indexes = (
        _cell_index(longitude, 180.0, bits_per_axis),
        _cell_index(latitude, 90.0, bits_per_axis),
    )

    def get_bit(position: int) -> Column:
        return getbit(
            cell_indexes[position % 2], lit(bits_per_axis - 1 - position // 2)
        )

    digits = [
        add_up(get_bit(5 * i + offset) * (16 >> offset) for offset in range(5))
        for i in range(precision)
    ]
    encoded = concat(
        *[substring(lit(GEOHASH_ALPHABET), digit + 1, 1) for digit in digits]
    )
    return when(latitude.between(-90, 90) & longitude.between(-180, 180), encoded)


def _cell_index(degrees: Column, limit: float, num_bits: int) -> Column:
    """Return the coordinate's cell index when ``[-limit, limit]`` is split into ``2**num_bits`` equal cells."""
    midpoint = 2 ** (num_bits - 1)
    return least(floor(degrees / (limit / midpoint)) + midpoint, lit(2 * midpoint - 1))
