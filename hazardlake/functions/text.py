"""Text expressions.  All are built-in Spark functions, so they run inside
whole-stage code generation."""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII white space, the
# information separators, NEL, and the Unicode space separators.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included);
    Spark's plain trim() removes only spaces."""
    return F.btrim(col, F.lit(WHITESPACE))


# Named character references that stand for one character, as one text.
_NAMED = "\x01".join(
    f"{name[:-1]}\x02{char}" for name, char in html5.items() if name.endswith(";") and len(char) == 1
)


def _referred(name: Column) -> Column:
    """The character that a reference such as ``amp``, ``#47`` or ``#x2F``
    names, or null."""
    named = F.str_to_map(F.lit(_NAMED), F.lit("\x01"), F.lit("\x02"))
    digits = F.when(name.rlike("^#[xX]"), F.substring(name, 3, 8)).when(
        name.startswith("#"), F.conv(F.substring(name, 2, 8), 10, 16)
    )
    number = F.conv(digits, 16, 10).cast("int")
    valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    code = F.when(valid, F.unhex(F.lpad(digits, 8, "0")))
    # Nearly all references are to the ampersand; the others are looked up.
    return (
        F.when(name == "amp", "&")
        .when(name.startswith("#"), F.decode(code, "UTF-32"))
        .otherwise(F.try_element_at(named, name))
    )


def decode_entities(col: Column) -> Column:
    """Decode every character reference once: named, decimal or hexadecimal,
    each ended by a semicolon.  What a reference decodes to is not read again,
    so ``&amp;lt;`` gives ``&lt;``; an unknown reference stays as it is."""
    parts = F.split(col, "&")

    def decoded(part: Column) -> Column:
        name = F.regexp_extract(part, r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z][a-zA-Z0-9]*);", 1)
        rest = F.substring(part, F.length(name) + 2, F.length(part))
        return F.coalesce(F.concat(F.when(name != "", _referred(name)), rest), F.concat(F.lit("&"), part))

    tail = F.transform(F.slice(parts, F.lit(2), F.size(parts)), decoded)
    return F.when(F.contains(col, F.lit("&")), F.array_join(F.concat(F.slice(parts, 1, 1), tail), "")).otherwise(col)


def reported_by(notification_from: Column) -> Column:
    """Reporting country from a sender text such as ``'Italy (IT)'``.

    The text's first p-2 characters, p being the 1-based position of its
    first ``'('``, when p >= 2; otherwise null.  ``'Name(XX)'`` therefore
    gives ``'Nam'``: the offset assumes a space before the bracket.
    """
    p = F.instr(notification_from, "(")
    return F.when(p >= 2, F.substring(notification_from, F.lit(1), p - 2))


def clip_head(col: Column, width: int) -> Column:
    """Keep the first ``width`` characters."""
    return F.when(F.length(col) > width, F.substring(col, 1, width)).otherwise(col)


def clip_tail(col: Column, width: int) -> Column:
    """Keep what lies after the first ``width`` characters when the text is
    longer than that, for comparison with tables clipped that way."""
    return F.when(F.length(col) > width, F.substring(col, width + 1, 1 << 30)).otherwise(col)
