"""Text expressions: single-space tokenizing, digests and symbol tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words made of these symbols are treated as noise by the cleaned word counts.
SPECIAL_SYMBOLS = ("&", "|", "#", "^", "@")


def split_on_space(line: Column | str) -> Column:
    """Tokens of a line split at every single space and nothing else.

    ``k`` spaces give ``k + 1`` tokens, so leading, trailing and doubled spaces and empty lines give
    empty tokens; tabs, carriage returns and punctuation stay inside tokens.
    """
    return F.split(F.col(line) if isinstance(line, str) else line, " ", -1)


def word_digest(word: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a word."""
    return F.md5(F.col(word) if isinstance(word, str) else word)


def is_special_token(word: Column | str, symbols: Iterable[str] = SPECIAL_SYMBOLS, sep: str = "-") -> Column:
    """True when some part of the word, split at ``sep``, equals one of the symbols exactly.

    Equality, not containment: ``a-&-b`` and ``|`` match, ``C#`` and ``a&b`` do not.
    """
    col = F.col(word) if isinstance(word, str) else word
    parts = F.split(col, _regex_literal(sep), -1)
    return F.arrays_overlap(parts, F.array(*[F.lit(s) for s in symbols]))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in text)
