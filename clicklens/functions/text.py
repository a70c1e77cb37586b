"""Text column expressions: the topic jobs' tokenizer and the word count's
space split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, line feed, carriage return,
# form feed and vertical tab (Java's \s class).
WHITESPACE_CLASS = r"[ \t\n\r\f\x0B]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text) -> Column:
    """Lower-case (full Unicode mapping) and split at every whitespace
    character.

    Leading or doubled separators give empty tokens, trailing ones are
    dropped; empty text gives ``[""]`` and text made only of separators gives
    ``[]``. NULL text gives NULL.
    """
    t = _col(text)
    stripped = F.regexp_replace(F.lower(t), WHITESPACE_CLASS + r"+\z", "")
    return (F.when(t.rlike(r"\A" + WHITESPACE_CLASS + r"+\z"), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, WHITESPACE_CLASS)))


def split_on_space(text) -> Column:
    """Split at every U+0020 space only, keeping empty words, case and
    punctuation (``"a  b "`` gives ``["a", "", "b", ""]``)."""
    return F.split(_col(text), " ")
