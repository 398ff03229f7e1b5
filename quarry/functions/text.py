"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inline formatting elements that citation titles may carry; their text is kept.
INLINE_TAGS = ("i", "b", "u", "sub", "sup")

# English month names; a month may be written in full or as its first three letters.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def col_ref(name: str) -> Column:
    """Column by name, quoted so that names such as ``#chr`` or ``pos(1-based)`` work."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (not only the space character)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_ascii_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else; NULL stays NULL."""
    return c.rlike(r"^[0-9]+\z")


def null_sentinel(c: Column, sentinel: str = ".") -> Column:
    """A whole cell equal to the sentinel becomes NULL."""
    return F.nullif(c, F.lit(sentinel))


def first_token(c: Column, sep: str = ";") -> Column:
    """First value of a multi-value cell such as ``0.25;.;0.9``."""
    return F.substring_index(c, sep, 1)


def truncate_text(c: Column, n: int = 255) -> Column:
    """Cut text to its first ``n`` characters (code points)."""
    return F.substring(c.cast("string"), 1, n)


def strip_inline_tags_in(xml: Column, element: str) -> Column:
    """Remove inline formatting tags inside every ``element`` of a raw XML string.

    Runs on the raw text before parsing, so entities such as ``&lt;i&gt;`` stay literal text
    and are decoded later by the parser.  The text is cut before each opening tag of the
    element, and only what stands before the closing tag is searched, so the time grows
    with the length of the text.
    """
    tags = rf"</?(?:{'|'.join(INLINE_TAGS)})(?:\s[^<>]*)?/?>"

    def clean(part: Column) -> Column:
        end = F.locate(f"</{element}>", part)
        inside = F.regexp_replace(part.substr(F.lit(1), end - 1), tags, "")
        opened = part.startswith(f"<{element}") & (end > 0)
        return F.when(opened, F.concat(inside, part.substr(end, F.length(part)))).otherwise(part)

    return F.array_join(F.transform(F.split(xml, rf"(?=<{element}[\s>/])"), clean), "")


def month_number(text: Column) -> Column:
    """Calendar month 1-12 from ``2``, ``02``, ``Feb`` or ``February`` in any case; else NULL."""
    lowered = F.lower(text)
    by_name = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(MONTH_NAMES, start=1))):
        by_name = F.when((lowered == name) | (lowered == name[:3]), F.lit(i)).otherwise(by_name)
    digits = F.when(text.rlike(r"^[0-9]{1,2}\z"), text.try_cast("int"))
    numeric = F.when(digits.between(1, 12), digits)
    return F.coalesce(numeric, by_name)
