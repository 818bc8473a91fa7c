"""Quality rules: a table of thresholds compiled into one Spark projection.

``RULES`` names a ratio of two counts and the range it may lie in. The counts and
the rules are Spark expressions, so judging a corpus is one pass without a shuffle
and without Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from wxlake.llm.common import SPACE, WORD, documents

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are with as be at by this have from or an not but "
    "der die das und ist von mit den zu ein eine nicht auf für sich des dem im als auch "
    "le la les de des et un une en que qui dans est pour pas sur au ce il par plus "
    "el los las del y se por con para su al lo como más o"
).split()
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``count`` over ``per`` lies between ``least`` and ``most``; texts with ``per`` under ``from_`` are not judged by it."""

    count: str
    per: str
    least: float | None = None
    most: float | None = None
    from_: int = 0

    def broken(self, counts: Column) -> Column:
        ratio = counts[self.count] / F.greatest(counts[self.per], F.lit(1))
        bounds = [ratio < self.least] * (self.least is not None) + [ratio > self.most] * (self.most is not None)
        return reduce(Column.__or__, bounds) & (counts[self.per] >= self.from_)


RULES = {
    "word_length": Rule("word_chars", "n_words", least=2, most=14),
    "symbols": Rule("n_symbols", "n_words", most=0.1),
    "stop_words": Rule("n_stop_words", "n_latin_words", least=0.02, from_=30),
    "repeated_lines": Rule("n_dup_lines", "n_lines", most=0.3),
    "repeated_words": Rule("n_repeat_words", "n_words", most=0.2),
}


def _named(column: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``column``, which is computed once however often ``then`` uses it, and also if the result is filtered by."""
    return F.transform(F.array(column), then)[0]


def _windows(words: Column) -> Column:
    """Hash and place of all windows of five words, sorted, so that equal ones are neighbours; null if there is one at most."""
    places = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(places, lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))).alias("h"), i.alias("i")))
    return F.when(F.size(words) > WINDOW, F.array_sort(windows))


def _places(windows: Column) -> Column:
    """Where windows begin that have an equal neighbour, in order."""
    again = F.filter(windows, lambda w, k: (w["h"] == F.get(windows, k - 1)["h"]) | (w["h"] == F.get(windows, k + 1)["h"]))
    return F.array_sort(F.transform(again, lambda w: w["i"]))


def _covered(places: Column) -> Column:
    """Words in windows at the given places, each once: each window adds its words up to the next one's."""
    step = lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))
    return F.coalesce(F.aggregate(F.transform(places, step), F.lit(0).cast("long"), lambda n, x: n + x), F.lit(0))


def text_counts(text: Column) -> Column:
    """A struct of the counts that rules refer to; a null text has zeros."""
    def counted(s: Column) -> Column:
        t, words, lines = s["t"], s["words"], s["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(t, " \t\n\v\f\r", "")).cast("long").alias("word_chars"),
            (F.length(t) - F.length(F.translate(t, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            # Other scripts have no stop words in the list, and are not judged by them.
            F.size(F.filter(words, lambda w: (w >= "A") & (w < "{"))).cast("long").alias("n_latin_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _named(_windows(words), lambda w: _named(_places(w), _covered)).alias("n_repeat_words"),
        )

    split = lambda t: F.struct(
        t.alias("t"), F.filter(F.split(t, SPACE), lambda w: w != "").alias("words"), F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    return _named(F.coalesce(text, F.lit("")), lambda t: _named(split(t), counted))


def judged(docs: DataFrame, text: str = "text", rules: dict[str, Rule] = RULES) -> DataFrame:
    """Each row of ``docs``, as struct ``doc``, with its counts, ``base_failed``, ``broken`` and ``kept``.

    ``base_failed``: under 10 words, or over a fifth of them in repeated windows.
    ``broken`` lists the rules that a text breaks; it is kept if it breaks none and
    did not fail before. Rows are judged one by one: equal rows get equal verdicts,
    and null or empty texts fail. Any other columns pass through inside ``doc``.
    """
    def verdict(c: Column) -> Column:
        base = (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])
        broken = F.array_compact(F.array(*(F.when(r.broken(c), F.lit(name)) for name, r in rules.items())))
        return F.struct(c.alias("counts"), base.alias("base_failed"), broken.alias("broken"), (~base & (F.size(broken) == 0)).alias("kept"))

    found = docs.select(F.struct("*").alias("doc"), _named(text_counts(F.col(text)), verdict).alias("verdict"))
    return found.select("doc", "verdict.counts.*", "verdict.base_failed", "verdict.broken", "verdict.kept")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judged(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken", "n_stop_words", "n_lines"
    )
