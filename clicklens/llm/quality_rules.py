"""Filtering documents by measures of their texts, with thresholds that the
corpus sets itself.

What is an unusual share of repeated words or symbols depends on the language
and on the source: lists, code and verse differ from prose. So each language
and source gets fences of its own, read from quantile sketches of its
documents. A sketch is small and sketches add up, so a source that holds a
third of all rows is summed up by many tasks, and a small one leans on the
sketch of its whole language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.flat_text import IS_SPACE, flat_bytes, map_texts, mix, span_hashes, word_spans
from clicklens.llm.links import stored

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether its owner has it more than once, and whether it
    had it before."""
    order = np.lexsort((keys, owner))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order[1:]] == keys[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    again, before = np.empty(len(keys), bool), np.empty(len(keys), bool)
    again[order], before[order] = same[1:] | same[:-1], same[:-1]
    return again, before


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those of them that equal an
    earlier line."""
    n, texts = int(offsets[-1]), len(offsets) - 1
    cut = np.zeros(n + 1, bool)
    cut[1:] = data[:n] == 0x0A
    cut[offsets] = True
    starts = np.flatnonzero(cut[:n])
    ends = np.append(starts[1:], n)[:len(starts)]
    ends = ends - (data[ends - 1] == 0x0A)
    visible = np.concatenate([[0], np.cumsum(~IS_SPACE[data[:n]])])
    held = visible[ends] > visible[starts]
    starts, ends = starts[held], ends[held]
    owner = np.searchsorted(offsets, starts, "right") - 1
    # Only lines as long as another of their text are read again.
    alike = np.flatnonzero(_repeats(ends - starts, owner)[0])
    _, before = _repeats(span_hashes(data, starts[alike], ends[alike]), owner[alike])
    return np.bincount(owner, minlength=texts), np.bincount(owner[alike][before], minlength=texts)


def measure(column: pa.Array) -> list[np.ndarray]:
    """The ``MEASURES`` of each text. Words are runs without ASCII white
    space. A word counts as repeated in every window of three words that its
    text has twice or more."""
    data, offsets = flat_bytes(column)
    n, texts = int(offsets[-1]), len(offsets) - 1
    starts, ends, per_text = word_spans(data, offsets)
    n_words = np.diff(per_text)

    def total(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    owner = np.repeat(np.arange(texts), n_words)
    words = span_hashes(data, starts, ends)
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        whole = np.flatnonzero(owner[2:] == owner[:-2])
        windows = mix(mix(words[whole] ^ mix(words[whole + 1])) + words[whole + 2])
        again = whole[_repeats(windows, owner[whole])[0]]
        for k in range(3):
            repeated[again + k] = True
    lines, earlier = _repeated_lines(data, offsets)
    return [n_words, total(((data[:n] & 0xC0) != 0x80) & ~IS_SPACE[data[:n]]), total(SYMBOLS[data[:n]]),
            lines, earlier, np.bincount(owner[repeated], minlength=texts)]


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``MEASURES`` of its texts instead of the texts; a
    null or empty text has zeros. Columns of the same names are replaced."""
    return map_texts(docs, text, MEASURES, measure, keep_text=False)


#: Judged shares: numerator, denominator, whether a low value is as odd as a
#: high one, and how far a text may stray where its neighbours hardly differ.
RULES = {
    "word_length": ("word_chars", "n_words", True, 1.5),
    "symbols": ("n_symbols", "n_words", False, 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", False, 0.4),
    "repeated_words": ("n_repeat_words", "n_words", False, 0.4),
}
#: Fences stand this many times the middle half's width beyond it.
REACH = 3
#: Size of a sketch; its quantiles are then off by about 0.4 % of the rows.
SKETCH = 800


def _share(rule: str) -> Column:
    part, whole, _, _ = RULES[rule]
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


def fences(rows: DataFrame, language: str, source: str, least: int = 200) -> DataFrame:
    """``(language, source, <rule>_low, <rule>_high ...)``: one row for each
    pair in ``rows``, which hold ``MEASURES``.

    A pair with fewer than ``least`` rows takes the fences of its language.
    """
    groups = rows.groupBy(F.col(f"`{language}`").alias("_language"), F.col(f"`{source}`").alias("_source")).agg(
        F.count("*").alias("_n"), *[F.kll_sketch_agg_double(_share(r), F.lit(SKETCH)).alias(r) for r in RULES])
    groups = stored(groups, "quality-sketches")
    wider = groups.groupBy(F.col("_language").alias("_of")).agg(
        *[F.kll_merge_agg_double(r, F.lit(SKETCH)).alias(f"_all_{r}") for r in RULES])
    own = F.col("_n") >= least
    found = groups.join(wider, F.col("_language").eqNullSafe(F.col("_of")))
    limits = []
    for rule, (_, _, both, slack) in RULES.items():
        low, high = (F.kll_sketch_get_quantile_double(F.when(own, F.col(rule)).otherwise(F.col(f"_all_{rule}")), F.lit(q))
                     for q in (0.25, 0.75))
        room = F.greatest(REACH * (high - low), F.lit(slack))
        limits += [(high + room).alias(f"{rule}_high"), (low - room if both else F.lit(0.0)).alias(f"{rule}_low")]
    return found.select("_language", "_source", *limits)


def judged(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
           least_words: int = 50, most_repeated: int = 50, least: int = 200) -> DataFrame:
    """``docs`` without their texts, with ``MEASURES``, ``base_failed``,
    ``strays`` and ``kept``.

    A document fails at the base if it has fewer than ``least_words`` words or
    if over ``most_repeated`` percent of them stand in repeated windows. The
    others set the fences of their language and source (a null is a value like
    any other) and are kept if they lie within; ``strays`` names the rules
    that they break. A null or empty text fails at the base. Rows stay one for
    one, and a share that equals its fence lies within. Sketches draw at
    random beyond ``SKETCH`` rows, so a text right at a fence may fall on
    either side of it from run to run.
    """
    few = F.col("n_words") < least_words
    rows = stored(measured(docs.drop("base_failed", "strays", "kept"), text)
                  .withColumn("base_failed", few | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))),
                  "quality-measures")
    limits = fences(rows.where(~F.col("base_failed")), language, source, least)
    same = (F.col(f"`{language}`").eqNullSafe(F.col("_language")) & F.col(f"`{source}`").eqNullSafe(F.col("_source")))
    broken = [F.when(~_share(r).between(F.col(f"{r}_low"), F.col(f"{r}_high")), F.lit(r)) for r in RULES]
    strays = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*broken)))
    return (rows.join(limits, same, "left").withColumn("strays", strays)
            .select(*rows.columns, "strays", (~F.col("base_failed") & (F.size("strays") == 0)).alias("kept")))
