"""Tokenizing text for the word blacklist."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default blacklist of the word filter.
DEFAULT_BLACKLIST = ("a", "b", "c")

# Tokens are separated by runs of ASCII space, tab, CR and LF only.
SEPARATORS = r"[ \t\r\n]+"


# Lists up to this length are removed with generated array_remove calls;
# longer ones use one lambda filter.
_UNROLL_LIMIT = 32


def tokens(text: Column) -> Column:
    """Non-empty tokens of ``text`` in order; an empty array for null text."""
    parts = F.split(F.coalesce(text, F.lit("")), SEPARATORS, -1)
    return F.array_remove(parts, "")


def count_listed(toks: Column, words: tuple[str, ...]) -> Column:
    """How many tokens are exactly one of ``words`` (case-sensitive)."""
    listed = tuple(dict.fromkeys(w for w in words if w is not None))
    if len(listed) > _UNROLL_LIMIT:
        return F.size(F.filter(toks, lambda t: t.isin(*listed)))
    kept = toks
    for word in listed:
        kept = F.array_remove(kept, word)
    return F.size(toks) - F.size(kept)
