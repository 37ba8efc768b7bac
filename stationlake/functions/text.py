"""String expressions: trimming, decoding and marker tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.schemas import LEGACY_CHARSET

# ASCII control characters and the space, U+0000 to U+0020: what delivered text pads with.
ASCII_BLANKS = "".join(chr(i) for i in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c) -> Column:
    """Trim ASCII spaces and control characters from both ends; inner spaces stay."""
    return F.btrim(_col(c), F.lit(ASCII_BLANKS))


def is_blank(c) -> Column:
    """True where the text is empty or only ASCII spaces and control characters."""
    return _col(c).rlike("^[\\x00-\\x20]*$")


def decode_bytes(c, charset: str = LEGACY_CHARSET) -> Column:
    """Decode a binary column; with ISO-8859-1 every byte becomes one character."""
    return F.decode(_col(c), charset)


def contains_any(c, markers: Iterable[str]) -> Column:
    """True where the text contains any of the markers (case-sensitive, anywhere)."""
    col = _col(c)
    cond = None
    for m in markers:
        test = col.contains(m)
        cond = test if cond is None else (cond | test)
    return cond if cond is not None else F.lit(False)
