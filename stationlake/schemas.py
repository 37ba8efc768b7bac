"""Declared table schemas and the fixed values of the delivery formats."""

from __future__ import annotations

from pyspark.sql import types as T

# Observation columns in delivery order; text fields 0 to 17 map onto them by position.
OBSERVATION_COLUMNS = [
    "sid", "date", "qn_3", "fx", "fm", "qn_4", "rsk", "rskf", "sdk",
    "shk_tag", "nm", "vpm", "pm", "tmk", "upm", "txk", "tnk", "tgk",
]
# Quality-code columns (integers) and measure columns (doubles).
QUALITY_COLUMNS = ["qn_3", "qn_4"]
DOUBLE_COLUMNS = [
    "fx", "fm", "rsk", "rskf", "sdk", "shk_tag", "nm", "vpm", "pm",
    "tmk", "upm", "txk", "tnk", "tgk",
]
# The 16 measure columns after sid and date, in table order.
MEASURE_COLUMNS = OBSERVATION_COLUMNS[2:]

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField("sid", T.IntegerType(), False), T.StructField("date", T.DateType(), False)]
    + [
        T.StructField(c, T.IntegerType() if c in QUALITY_COLUMNS else T.DoubleType(), True)
        for c in MEASURE_COLUMNS
    ]
)

STATION_COLUMNS = ["sid", "von", "bis", "height", "lat", "lon", "wsname", "state"]
STATION_SCHEMA = T.StructType([
    T.StructField("sid", T.IntegerType(), False),
    T.StructField("von", T.DateType(), False),
    T.StructField("bis", T.DateType(), False),
    T.StructField("height", T.IntegerType(), False),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("wsname", T.StringType(), False),
    T.StructField("state", T.StringType(), False),
])

# Marker for a missing value in delivered text and in tables loaded without cleaning.
MISSING_MARKER = -999

# Delivered observation text: field separator, header marker and number of typed fields.
FIELD_SEPARATOR = ";"
OBSERVATION_HEADER_MARKER = "STATIONS_ID;"
OBSERVATION_FIELD_COUNT = 18
# Name prefix of the data member inside an observation archive.
DATA_MEMBER_PREFIX = "produkt_klima_tag_"
# Character set of delivered text.
LEGACY_CHARSET = "ISO-8859-1"
# Date layout of delivered text.
DATE_PATTERN = "yyyyMMdd"

# Lines of the station catalogue text that are headers or separators, not stations.
CATALOG_MARKERS = ["Stations_id", "-----------"]
# Markers dropped from any raw text: the observation header and the catalogue headers.
ALL_HEADER_MARKERS = [OBSERVATION_HEADER_MARKER] + CATALOG_MARKERS

# Fixed-width catalogue layout: column, 0-based start, end (exclusive), type.
CATALOG_LAYOUT = [
    ("sid", 0, 5, "int"),
    ("von", 6, 14, "date"),
    ("bis", 15, 23, "date"),
    ("height", 24, 38, "int"),
    ("lat", 39, 50, "double"),
    ("lon", 51, 60, "double"),
    ("wsname", 61, 101, "string"),
    ("state", 102, 200, "string"),
]
# A catalogue line must reach at least into the state field (position 103, 1-based).
CATALOG_MIN_LENGTH = 103

# Mean radius of the earth used for great-circle distances, km.
EARTH_RADIUS_KM = 6371.0


def observation_fields():
    """(name, position, kind) for the typed fields of a delivered observation line."""
    out = []
    for pos, name in enumerate(OBSERVATION_COLUMNS):
        if name == "date":
            kind = "date"
        elif name == "sid" or name in QUALITY_COLUMNS:
            kind = "int"
        else:
            kind = "double"
        out.append((name, pos, kind))
    return out
