"""Column expressions for cleaning cell text and recognising numbers.

Every function here builds a Spark ``Column`` from built-in functions, so the
work stays in the JVM and inside generated code. They are the scalar rules
the table jobs apply to whole cell, label and header columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() knows it: ASCII controls TAB..CR,
# the separators U+001C..U+001F, NEL, and every Unicode space/line/paragraph separator.
WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

# White space in ASCII text that isn't one plain space.
ASCII_GAPS = r"[\t-\r\x{1c}-\x{20}]{2,}|[\t-\r\x{1c}-\x{1f}]"

# Footnote marks deleted from cells: superscript digits 0-9, dagger and double dagger.
FOOTNOTE_CHARS = "⁰¹²³⁴⁵⁶⁷⁸⁹†‡"

# Bracketed footnote marks: one letter, or a roman numeral made of i, v and x, in any case.
FOOTNOTE_BRACKETS = r"\((?:[a-zA-Z]|[ivxIVX]+)\)"

# Characters turned into a plain space or hyphen: no-break space, narrow no-break
# space, figure space, and the minus sign U+2212. The en dash is kept.
SPACE_LIKE = "\u00a0\u202f\u2007\u2212"
SPACE_LIKE_TO = "   -"

# Line breaks that split page text into lines (those of Python's str.splitlines).
LINE_BREAKS = r"\r\n|[\n\r\x{0b}\x{0c}\x{1c}-\x{1e}\x{85}\x{2028}\x{2029}]"

# What keeps the columns of a text line apart, for Python code.
COLUMN_GAP = re.compile(r"\s{2,}")

# A number as read from a value cell: optional sign, a digit, then digits,
# white space, dots and commas.
NUMBER_TOKEN = r"[-+]?[0-9][0-9\t-\r\x{1c}-\x{1f}\x{85}\p{Z}.,]*"

# Placeholders that carry no value; the cell text becomes a note.
PLACEHOLDERS = ("n/a", "na", "-", "–")

# Trailing bracketed unit of a label or header.
LABEL_UNIT = r"^(.+?)" + WS + r"*\(([^()]+)\)$"

# Page references in overview text, such as 'p. 12' or 'page 7'.
PAGE_REFERENCE = r"(?:p\.|page)" + WS + r"*([0-9]{1,4})"


def clean(c: Column) -> Column:
    """Normalise text: null to '', drop footnote marks, unify spaces and minus, collapse white space."""
    t = F.coalesce(c, F.lit(""))
    t = F.translate(t, FOOTNOTE_CHARS, "")
    t = F.regexp_replace(t, FOOTNOTE_BRACKETS, "")
    t = F.translate(t, SPACE_LIKE, SPACE_LIKE_TO)
    t = F.regexp_replace(t, WS + "+", " ")
    return F.trim(t)


def clean_cell(c: Column) -> Column:
    """The same text as :func:`clean`, sooner for the many cells that are plain ASCII without brackets.

    ``c`` is used several times, so give a column of its own or a lambda's variable rather than an expression.
    """
    plain = (F.octet_length(c) == F.char_length(c)) & ~c.contains("(")
    return F.when(plain, F.trim(F.regexp_replace(c, ASCII_GAPS, " "))).otherwise(clean(c))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, "^" + WS + "+|" + WS + "+$", "")


def has_ascii_digit(c: Column) -> Column:
    return c.rlike("[0-9]")


def is_header_numeric(c: Column) -> Column:
    """True for a cleaned cell that reads as a plain number when telling header rows from body rows.

    Spaces are removed and a single comma without any dot is a decimal comma;
    the rest must be an optional sign, digits and at most one dot.
    """
    x = F.regexp_replace(c, WS, "")
    one_comma = (F.length(x) - F.length(F.replace(x, F.lit(","), F.lit(""))) == 1) & ~x.contains(".")
    y = F.when(one_comma, F.replace(x, F.lit(","), F.lit("."))).otherwise(x)
    # Most cells end in no digit, which is seen at once.
    return F.right(c, F.lit(1)).between("0", "9") & y.rlike(r"^[-+]?[0-9]*\.?[0-9]+$")


def is_label_numeric(c: Column) -> Column:
    """True for a cleaned cell that is numeric when choosing the label column (looser test)."""
    return c.rlike("^" + NUMBER_TOKEN + "$")


def number_match(c: Column) -> Column:
    """The first number token of a cleaned cell, trailing white space included, or null."""
    return F.regexp_substr(c, F.lit(NUMBER_TOKEN))


def without_spaces(c: Column) -> Column:
    return F.regexp_replace(c, WS, "")


def normalize_number(x: Column) -> Column:
    """Resolve thousands and decimal separators of a number without spaces into plain number text.

    ``x`` is used many times, so give a column of its own rather than an expression.

    With both ',' and '.', whichever comes last is the decimal mark and the other
    kind is deleted. With commas only, a last group of one or two characters makes
    every comma a dot, otherwise commas are deleted. Dots alone stay as they are.
    """
    has_c = x.contains(",")
    has_d = x.contains(".")
    last_sep = F.regexp_extract(x, r"([.,])[^.,]*$", 1)
    no_dots = F.replace(x, F.lit("."), F.lit(""))
    no_commas = F.replace(x, F.lit(","), F.lit(""))
    commas_to_dots = F.replace(x, F.lit(","), F.lit("."))
    tail_len = F.length(F.substring_index(x, ",", -1))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(has_c & has_d & (last_sep == ","), F.replace(no_dots, F.lit(","), F.lit(".")))
        .when(has_c & has_d, no_commas)
        .when(has_c & tail_len.isin(1, 2), commas_to_dots)
        .when(has_c, no_commas)
        .otherwise(x)
    )


def number_value(number_text: Column) -> Column:
    """The value of normalised number text: sign, digits and at most one dot, else null."""
    ok = number_text.rlike(r"^[-+]?[0-9]+(\.[0-9]*)?$")
    return F.when(ok, number_text.try_cast("double"))


def is_placeholder(c: Column) -> Column:
    return F.lower(c).isin(*PLACEHOLDERS)


def split_label_unit(text: Column) -> tuple[Column, Column]:
    """(base, unit) of a cleaned label or header with a trailing bracketed unit; unit is null without one."""
    m = text.endswith(")") & text.rlike(LABEL_UNIT)
    base = F.when(m, clean(F.regexp_extract(text, LABEL_UNIT, 1))).otherwise(text)
    unit = F.when(m, clean(F.regexp_extract(text, LABEL_UNIT, 2)))
    return base, unit


def scope_of(header_base: Column, note: Column) -> Column:
    """Scope of a value: market-based, location-based, or the header base."""
    parts = F.concat_ws(" ", F.nullif(header_base, F.lit("")), F.nullif(note, F.lit("")))
    s = F.lower(parts)
    return (
        F.when(s.contains("market") & s.contains("based"), F.lit("market-based"))
        .when(s.contains("location") & s.contains("based"), F.lit("location-based"))
        .otherwise(header_base)
    )


def join_distinct(parts: list[Column], sep: str = "; ") -> Column:
    """Join the non-blank parts in order without repeats."""
    arr = F.array(*[F.coalesce(p, F.lit("")) for p in parts])
    kept = F.filter(arr, lambda x: x != "")
    return F.array_join(F.array_distinct(kept), sep)


def safe_name(block: Column) -> Column:
    """File-safe form of a page block: runs of non-alphanumerics become '_', outer '_' removed."""
    s = F.regexp_replace(block, "[^0-9a-zA-Z]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.when(s == "", F.lit("pages")).otherwise(s)
