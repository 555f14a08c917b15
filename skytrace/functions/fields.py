"""Derived observation fields: altitude, callsigns, identifiers, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# alt_baro value an aircraft reports while on the ground.
GROUND = "ground"
# Transponder codes for hijack, radio failure and general emergency.
EMERGENCY_SQUAWKS = ["7500", "7600", "7700"]
# dbFlags bit for military aircraft.
MILITARY_FLAG = 1
# A plain 24-bit ICAO address: six lower-case hex digits.
ADDRESS_PATTERN = r"^[0-9a-f]{6}\z"
# A non-address track: '~' and six lower-case hex digits.
NON_ADDRESS_PATTERN = r"^~[0-9a-f]{6}\z"
# Airline-style callsign: three letters then a digit.
AIRLINE_CALLSIGN_PATTERN = r"^[A-Z]{3}[0-9]"


def altitude(alt_baro: Column) -> Column:
    """Barometric altitude as a number; null for 'ground', other text, NaN or infinity."""
    value = alt_baro.try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def callsign(flight: Column) -> Column:
    """Callsign with outer spaces removed; null when empty or missing."""
    trimmed = F.trim(flight)
    return F.when(trimmed != "", trimmed)


def callsign_prefix(call: Column) -> Column:
    """First three letters of an airline-style callsign, else null."""
    return F.when(call.rlike(AIRLINE_CALLSIGN_PATTERN), F.substring(call, 1, 3))


def is_address(hex_col: Column) -> Column:
    """hex is a plain 24-bit address as given (lower case)."""
    return hex_col.rlike(ADDRESS_PATTERN)


def is_military(flags: Column) -> Column:
    """Military bit set in a dbFlags-style bit set."""
    return (flags.bitwiseAND(F.lit(MILITARY_FLAG)) != 0)


def sorted_distinct(values: Column) -> Column:
    """Distinct non-null values of an array, ascending."""
    return F.array_sort(F.array_distinct(F.filter(values, lambda v: v.isNotNull())))
