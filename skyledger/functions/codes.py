"""Code lookup tables and decoding helpers for the daily climate data format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five core elements.
ELEMENTS = {
    "PRCP": "Precipitation",
    "SNOW": "Snowfall",
    "SNWD": "Snow depth",
    "TMAX": "Maximum temperature",
    "TMIN": "Minimum temperature",
}
CORE_ELEMENTS = tuple(ELEMENTS)
TEMPERATURES = ("TMAX", "TMIN")

# m_flag: how a value was measured.
MEASUREMENT_FLAGS = {
    "B": "two 12-hour totals",
    "D": "four 6-hour totals",
    "H": "hourly extreme or average",
    "K": "from knots",
    "L": "lagged",
    "O": "from oktas",
    "P": "presumed zero",
    "T": "trace",
    "W": "from WBAN code",
}

# q_flag: the quality check that a value failed.
QUALITY_FLAGS = {
    "D": "duplicate",
    "G": "gap",
    "I": "internal consistency",
    "K": "streak",
    "L": "multiday length",
    "M": "mega consistency",
    "N": "naught",
    "O": "climatological outlier",
    "R": "lagged range",
    "S": "spatial consistency",
    "T": "temporal consistency",
    "W": "too warm for snow",
    "X": "bounds",
    "Z": "investigation",
}

# s_flag: common data providers. This list is not exhaustive.
SOURCE_FLAGS = {
    "0": "US COOP",
    "A": "ASOS",
    "B": "ASOS",
    "C": "Environment Canada",
    "E": "ECA&D",
    "G": "GCOS",
    "M": "METAR",
    "N": "CoCoRaHS",
    "R": "NCEI Reference Network",
    "S": "Global Summary of Day",
}

# Third character of a station ID: the network that assigned the ID.
NETWORKS = {
    "0": "unspecified",
    "1": "CoCoRaHS",
    "C": "Cooperative",
    "E": "ECA&D",
    "M": "WMO",
    "N": "national",
    "R": "RAWS",
    "S": "SNOTEL",
    "W": "WBAN",
}
STATION_ID_LENGTH = 11

# Postal codes of the 50 U.S. states, excluding DC, territories and Canadian provinces.
US_STATE_CODES = tuple(
    "AK AL AR AZ CA CO CT DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY".split()
)

# Columns restricted to a fixed set of values, keyed by table.
ALLOWED_VALUES = {
    "stations": {"gsn_flag": ("GSN",), "hcn_crn_flag": ("HCN", "CRN")},
    "weather": {
        "m_flag": tuple(MEASUREMENT_FLAGS),
        "q_flag": tuple(QUALITY_FLAGS),
        "element": CORE_ELEMENTS,
    },
}


def decode(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up the label for `code` by exact match, returning null for unknown codes."""
    lookup = F.create_map(*(F.lit(text) for pair in labels.items() for text in pair))
    return F.try_element_at(lookup, code)


def decode_flag(flag: Column, labels: Mapping[str, str], unset: str) -> Column:
    """Look up a flag's label, falling back to the raw flag if unknown or `unset` if null."""
    return F.coalesce(decode(flag, labels), flag, F.lit(unset))


def country_prefix(station_id: Column) -> Column:
    """Extract the country code prefix from a station ID."""
    return F.substring(station_id, 1, 2)


def network_code(station_id: Column) -> Column:
    """Extract the network code from a station ID, or an empty string if the ID is too short."""
    return F.substring(station_id, 3, 1)


def is_us_state(state_code: Column) -> Column:
    """Check whether the code belongs to one of the 50 U.S. states."""
    return state_code.isin(*US_STATE_CODES)
