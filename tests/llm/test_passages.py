"""Repeated passages against brute force. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from wxlake.llm import passages

COLUMNS = "doc_id long, text string, place string, n_words string, strings int"


def without_repeats(rows, size):
    """Words of each row that no window of ``size`` words which begins twice or more covers."""
    split = [(t or "").encode().split() for _, t, *_ in rows]
    seen = Counter(tuple(w[i: i + size]) for w in split for i in range(len(w) - size + 1))
    out = Counter()
    for (doc, text, *_), words in zip(rows, split):
        gone = {i + k for i in range(len(words) - size + 1) if seen[tuple(words[i: i + size])] > 1 for k in range(size)}
        out[doc, text is None, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    text = lambda n: [rng.choice(["a", "b", "É", "wide", "Wide", "x,"]) + str(rng.randrange(30)) for _ in range(n)]
    common, long = text(14), text(900)
    texts = [" ".join(text(rng.randrange(30)) + common + text(rng.randrange(30))) for _ in range(40)]
    texts += texts[:5] + [texts[0].upper(), "\n\t".join(texts[1].split()) + " ", " ".join(long + text(5) + long[100:600]), "same " * 50, "one two " * 9]
    texts += [None, None, "", " \n", "short", " ".join(common), " ".join(common[:-1]), "no break " * 12]
    made = [(i % 55 if i % 7 else None, t, "clash", "clash", 1) for i, t in enumerate(texts)]
    return made + made[3:6] * 2


@pytest.mark.parametrize("crowd", [passages.CROWD, 4])
def test_every_repeated_passage_goes(spark, rows, crowd):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = passages.without_repeated_passages(docs, size=12, crowd=crowd)
    assert sorted(got.columns) == sorted([*docs.columns, "n_removed"])
    left = Counter((r.doc_id, r.text is None, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split())) for r in got.collect())
    assert left == without_repeats(rows, 12)


def test_texts_without_repeats_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, " a  b\tc \n"), (2, "a b c d")], "doc_id long, text string")
    assert {r.text for r in passages.without_repeated_passages(docs, size=4).collect()} == {" a  b\tc \n", "a b c d"}
    cut = {r.doc_id: r.text for r in passages.without_repeated_passages(docs, size=3).collect()}
    assert cut == {1: "", 2: "d"}
    assert passages.without_repeated_passages(docs.limit(0)).isEmpty()


def test_words_decide_where_hashes_agree(monkeypatch):
    ids, starts = np.array([1, 2, 3, 1, 2, 4, 3, 1]), np.arange(7)
    monkeypatch.setattr(passages, "_hashed", lambda values, size: np.zeros(len(values) - size + 1, np.uint64))
    found = passages._equal_neighbours(ids, starts, 2)
    assert found.tolist() == [True, False, True, True, False, False, True]
