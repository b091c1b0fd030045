"""String column expressions: name keys, person names, fallbacks, lists."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode decomposition
    (every code point from U+00C0 to U+024F whose canonical decomposition starts with an
    ASCII letter)."""
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c) -> Column:
    return F.translate(_col(c), ACCENTED, UNACCENTED)


def name_key(c) -> Column:
    """Matching key for free-typed names: trim, lower-case, strip accents, keep only letters,
    digits and spaces, collapse runs of spaces. Empty results become NULL."""
    s = strip_accents(F.lower(F.trim(_col(c))))
    s = F.regexp_replace(s, r"[^\p{L}\p{N} ]", "")
    s = F.trim(F.regexp_replace(s, r" {2,}", " "))
    return F.when(s == "", F.lit(None)).otherwise(s)


def normalize_text(c) -> Column:
    """Alias of :func:`name_key` for general text columns."""
    return name_key(c)


def display_name(c) -> Column:
    """'Surnames, Given' to 'Given Surnames'; a name without a comma is returned trimmed."""
    col = _col(c)
    parts = F.split(col, ",", 2)
    given = F.trim(F.get(parts, 1))
    surnames = F.trim(F.get(parts, 0))
    return F.when(F.instr(col, ",") > 0, F.concat_ws(" ", given, surnames)).otherwise(F.trim(col))


def first_non_blank(*cols) -> Column:
    """First argument that is neither NULL nor blank."""
    return F.coalesce(*[F.nullif(F.trim(_col(c)), F.lit("")) for c in cols])


def split_list(c, lower: bool = True) -> Column:
    """Comma list to an array of trimmed, non-empty items (optionally lower-cased)."""
    items = F.transform(F.split(_col(c), ","), lambda x: F.lower(F.trim(x)) if lower else F.trim(x))
    return F.filter(items, lambda x: x != "")


def paired_items(left, right) -> Column:
    """Two comma lists paired by position, as an array of (left, right), trimmed.

    An item without a partner is dropped, and so is a pair with a blank side."""
    pairs = F.zip_with(F.split(_col(left), ","), F.split(_col(right), ","),
                       lambda a, b: F.struct(F.trim(a).alias("left"), F.trim(b).alias("right")))
    return F.filter(pairs, lambda p: (p["left"] != "") & (p["right"] != ""))


def array_to_text(c, field: str | None = None, sep: str = ", ") -> Column:
    """Join array values (or one struct field of each element) into text."""
    col = _col(c)
    if field is not None:
        col = F.transform(col, lambda x: x.getField(field))
    return F.array_join(F.transform(col, lambda x: x.cast("string")), sep)
