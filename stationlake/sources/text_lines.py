"""Raw text lines in a legacy single-byte character set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.text import decode_bytes
from stationlake.schemas import LEGACY_CHARSET


def decode_lines(lines: DataFrame, raw: str = "raw", charset: str = LEGACY_CHARSET,
                 keep=("line_no",)) -> DataFrame:
    """Decode a binary line column into ``value``; nothing is trimmed or dropped."""
    return lines.select(*keep, decode_bytes(raw, charset).alias("value"))


def read_text_lines(spark: SparkSession, paths, charset: str = LEGACY_CHARSET) -> DataFrame:
    """Lines of text files, decoded from ``charset``, with the file path.

    Spark's text reader keeps each line's bytes as they are, so casting back to
    binary and decoding recovers characters outside UTF-8 such as ISO-8859-1 umlauts.
    """
    df = spark.read.text(paths)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        decode_bytes(F.col("value").cast("binary"), charset).alias("value"),
    )


def read_numbered_lines(spark: SparkSession, paths, charset: str = LEGACY_CHARSET) -> DataFrame:
    """Lines of text files with their 1-based line numbers: (path, line_no, value).

    Each file is read whole (catalogue files are small), decoded from ``charset`` and
    split on LF, CRLF or CR in the JVM; a final line ending starts no extra line.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        decode_bytes(F.col("value").cast("binary"), charset).alias("text"),
    )
    body = F.regexp_replace("text", "(\r\n|\r|\n)$", "")
    lines = files.select(
        "path", F.posexplode(F.split(body, "\r\n|\r|\n", -1)).alias("i", "value"), "text"
    )
    return lines.where(F.col("text") != "").select(
        "path", (F.col("i") + 1).cast("int").alias("line_no"), "value"
    )
