"""Text cleaning with native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace for trimming: the Unicode White_Space
# set plus the ASCII information separators 0x1C-0x1F, which Python's
# str.strip() also removes.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_strip(c) -> Column:
    """Strip Unicode whitespace (NBSP and newlines included) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def clean_text(c) -> Column:
    """Strip Unicode whitespace, then turn every comma into a space; NULL gives ''.

    The order matters: ``' a,b, '`` becomes ``'a b '``.
    """
    return F.coalesce(F.translate(unicode_strip(c), ",", " "), F.lit(""))


# Lower-case characters that fold to more letters: sharp s, the Latin ligatures.
_FOLDS = {"ß": "ss", "ﬀ": "ff", "ﬁ": "fi", "ﬂ": "fl", "ﬃ": "ffi", "ﬄ": "ffl", "ﬅ": "st", "ﬆ": "st"}


def casefold(c) -> Column:
    """Fold case, so that 'Straße' and 'STRASSE' agree; 'ı' and 'i' stay apart."""
    out = F.translate(F.lower(_col(c)), "ςſ", "σs")
    for letter, folded in _FOLDS.items():
        out = F.replace(out, F.lit(letter), F.lit(folded))
    return out
