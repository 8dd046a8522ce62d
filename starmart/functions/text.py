"""Text column expressions: outer white-space trimming, header tests, field splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes by default (str.isspace() is true):
# tab, LF, VT, FF, CR, the information separators U+001C..U+001F, space, NEL (U+0085),
# no-break space (U+00A0), U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove outer white space, Unicode white space included (not just spaces).

    Text whose first and last characters are printable ASCII is returned as it is;
    only the rest goes through the slower set-based trim. Text is ordered by its bytes, so a
    comparison with the first and the last such character tells them. The last character is
    looked at as a byte: to find it in text, all characters before it would be counted.
    """
    c = F.col(col) if isinstance(col, str) else col
    last = F.substring(c.cast("binary"), -1, 1)
    clean = (c >= "!") & (c < "\x7f") & (last >= F.lit(b"!")) & (last < F.lit(b"\x7f"))
    return F.when(clean, c).otherwise(F.btrim(c, F.lit(WHITESPACE_CHARS)))


def header_id(text: Column) -> Column:
    """The integer written before the final ':' of a header line; null if there is none."""
    return to_int(text.substr(F.lit(1), F.length(text) - 1))


def to_int(text: Column) -> Column:
    """Text to INT as Python's int() reads a field: outer white space and a sign are
    allowed; decimals, letters and empty text give null. Only text that is no integer as it
    stands is trimmed."""
    return F.coalesce(text.try_cast("int"), F.btrim(text, F.lit(WHITESPACE_CHARS)).try_cast("int"))


def is_digits(text: Column) -> Column:
    """True for one or more ASCII digits and nothing else."""
    return text.rlike("^[0-9]+$")


def split_all(text: Column, sep: str = ",") -> Column:
    """Split on every separator, keeping empty trailing fields."""
    return F.split(text, sep, -1)


def split_bounded(text: Column, parts: int, sep: str = ",") -> Column:
    """Split into at most ``parts`` pieces; the last piece keeps later separators."""
    return F.split(text, sep, parts)


def decode_latin1(raw: Column) -> Column:
    """Decode ISO-8859-1 bytes: byte n becomes code point n, never a replacement."""
    return F.decode(raw, "ISO-8859-1")
