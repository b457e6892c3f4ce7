"""String helpers for normalising codes and formatting menu and chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
MENU_SEPARATOR = " — "


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Trimming by a character set costs several times as much as the scan, so it is skipped for ASCII
    strings that start and end with a visible character. That fast path covers nearly every code.
    """
    text = as_column(text)
    is_ascii = F.length(text) == F.octet_length(text)
    is_trimmed = is_ascii & (text >= "!") & (F.substring(text, -1, 1) >= "!")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def clean_code(code: ColumnOrName) -> Column:
    """Normalise an airline or airport code by trimming and uppercasing it."""
    return F.upper(strip(code))


def squeeze_white_space(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.regexp_replace(strip(text), f"[{WHITESPACE}]+", " ")


def route_key(
    origin: ColumnOrName, destination: ColumnOrName, separator: str = "_"
) -> Column:
    """Build the key of a directed route, or null if the origin or destination is null."""
    return F.concat(origin, F.lit(separator), destination)


def menu_label(code: ColumnOrName, name: ColumnOrName) -> Column:
    """Format a label as ``CODE — name``, falling back to the code if the name is null or blank."""
    return F.when(
        strip(name) != "", F.concat(code, F.lit(MENU_SEPARATOR), name)
    ).otherwise(as_column(code))


def code_of_label(label: ColumnOrName) -> Column:
    """Extract the code from a menu label."""
    return F.substring_index(label, MENU_SEPARATOR, 1)


def chart_label(code: ColumnOrName, name: ColumnOrName) -> Column:
    """Format an airline's chart axis label as ``CODE - name``."""
    return F.concat_ws(" - ", code, name)


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return F.format_number(count, 0)


def format_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Format 1 of 16 as ``6.2%``. Rounds half to even in integer arithmetic, so complementary shares sum to 100.0."""
    scaled = as_column(part) * 1000
    whole = as_column(whole)
    tenths = F.call_function("div", scaled, whole)
    twice_remainder = scaled % whole * 2
    tenths += (twice_remainder + tenths % 2 > whole).cast("int")
    return F.concat(F.floor(tenths / 10), F.lit("."), tenths % 10, F.lit("%"))


def format_count_with_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Format a stacked bar label: ``12,345``, with ``(12.3%)`` on a second line."""
    return F.concat(
        format_count(part), F.lit("\n("), format_percent(part, whole), F.lit(")")
    )
