"""Byte and text helpers over message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD.

    Nothing else changes: blanks, newlines, case and Unicode form are kept.
    Zero bytes give the empty string and a null value stays null.
    """
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def hex_text(col: Column | str) -> Column:
    """Upper-case hexadecimal text of bytes; null stays null, zero bytes give ''."""
    return F.hex(F.col(col) if isinstance(col, str) else col)


# Characters trimmed around free-text labels: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def normalise_label(col: Column | str) -> Column:
    """Trim surrounding white space and lower-case, for grouping free text labels."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(WHITE_SPACE)))
