"""Word by word encoding against the whole text by the library, and parts of batches."""

import os
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wxlake.llm.tokens import WordwiseTokenizer, slices

# Made up for the test: pieces that meet in any order, with all kinds of white space and accents.
PARTS = [" ", "  ", "\n", "\t", " ", "\x1f", ".", ",", "don't", "Él", "éçß", "ÀÞ", "é", "ab", "Ab", "x1.5,", "Σας", "İ", "日本", "###", "'s", "<|endoftext|>", "\r\n"]


@pytest.mark.parametrize("name, end", [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 1)])
def test_same_ids_as_the_library(name, end):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(3)
    texts = [None, "", " "] + ["".join(rng.choices(PARTS, [9] + [2] * (len(PARTS) - 3) + [0.2, 1], k=rng.randint(1, 12))) for _ in range(4000)]
    whole = Tokenizer.from_file(path)
    for remembered in (600_000, 50):
        ids, ends = WordwiseTokenizer(path, remembered).encode(pa.array(texts), end)
        for text, a, b in zip(texts, ends, ends[1:]):
            assert ids[a:b].tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, end], repr(text)


def test_memory_goes_back_after_the_last_part(monkeypatch):
    given_back = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: given_back.append(True)))
    parts = slices(pa.record_batch({"n": range(5)}), 2)
    assert [next(parts)["n"].to_pylist() for _ in range(3)] == [[0, 1], [2, 3], [4]] and not given_back
    assert not list(parts) and given_back == [True]
