"""Text expressions with the exact folding rules of the booking service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the four separators U+001C-U+001F.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_EDGE_WS = f"^{_WS}+|{_WS}+$"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Label of the catalogue section for services without a category ("other services").
OTHER_SERVICES_LABEL = "Overige diensten"
# Slug used when a name has no letters or digits ("business").
EMPTY_SLUG = "bedrijf"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of every kind (like Python ``str.strip``)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing ASCII spaces (U+0020) only; tabs and other blanks stay."""
    return F.trim(col)


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only, leaving accented and other letters untouched (SQL ``lower``)."""
    return F.translate(col, _UPPER, _LOWER)


def remove_spaces(col: Column) -> Column:
    """Remove every ASCII space (U+0020)."""
    return F.replace(col, F.lit(" "), F.lit(""))


def slug_base(name: Column) -> Column:
    """Slug stem of a company name.

    The name is stripped and lower-cased; each run of characters outside a-z and 0-9 becomes
    one dash; dashes at the edges go; an empty result becomes ``bedrijf``. Accented letters
    are separators, so 'Café Zoë' gives 'caf-zo'.
    """
    dashed = F.regexp_replace(F.lower(strip_ws(name)), "[^a-z0-9]+", "-")
    trimmed = F.regexp_replace(dashed, "^-+|-+$", "")
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(EMPTY_SLUG))


def slug_family(slug: Column) -> Column:
    """Stem shared by every slug a base can collide with: trailing ``-<digits>`` groups removed."""
    return F.regexp_replace(slug, "(-[0-9]+)+$", "")


def blank_to_null(col: Column) -> Column:
    """NULL for an empty string; other values, blanks of spaces included, unchanged."""
    return F.nullif(col, F.lit(""))


def is_blank(col: Column) -> Column:
    """True when the text is NULL or empty after stripping all white space."""
    return col.isNull() | (strip_ws(col) == "")


def country_of_number(number: Column) -> Column:
    """Country of a phone number: +32 is Belgium, +31 the Netherlands, anything else none."""
    return (
        F.when(number.startswith("+32"), F.lit("BE"))
        .when(number.startswith("+31"), F.lit("NL"))
        .otherwise(F.lit(None).cast("string"))
    )
