"""Token ids of texts, by any BPE file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = "\x1f"
#: Letters that stay whole under Unicode normalisation and have one lower-case form.
_ACCENTED = "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile(f" ?[a-zA-Z{_ACCENTED}]+").fullmatch


class WordwiseTokenizer:
    """Encodes texts by the distinct words in them.

    BPE never merges across the places where these tokenizers split a text, and a
    space before a visible character is always such a place, as is the end of a
    word before a full stop or comma. So a text is cut there, each distinct piece is
    encoded once and remembered, and the ids are put together. Strings of special
    tokens inside a text get those tokens' ids, as the library does by default, or
    count as ordinary text if ``literal``.
    """

    def __init__(self, path: str, remembered: int = 600_000, literal: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = literal
        special = [] if literal else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._uncut = "|".join(re.escape(s) for s in [_CUT, *special])
        self._word_ends = bool(self._tokenizer.model.end_of_word_suffix)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._remembered, self._ids = remembered, {}
        # The model knows bytes by characters that stand for them.
        in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._in_bytes = {ord(c): in_bytes.pre_tokenize_str(c)[0][0] for c in f" {_ACCENTED}"}

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """Plain words go straight to the BPE model, in the form in which the tokenizer hands them over."""
        found = list(map(self._ids.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(self._ids) + len(new) > self._remembered:
            self._ids = {}
        tokenize, kind = self._tokenizer.model.tokenize, "H" if self.dtype.itemsize == 2 else "I"
        rest = []
        for i in new:
            p = pieces[i]
            if _PLAIN(p):
                word = p.lstrip(" ").lower() if self._word_ends else p
                word = word.replace(" ", self._in_bytes[32]) if word.isascii() else word.translate(self._in_bytes)
                found[i] = self._ids[p] = array(kind, [t.id for t in tokenize(word)]).tobytes()
            else:
                rest.append(i)
        for i, e in zip(rest, self._tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            found[i] = self._ids[pieces[i]] = array(kind, e.ids).tobytes()
        return found

    def _pieces(self, texts: pa.Array) -> pa.Array:
        """Each text as a list of pieces that can be encoded on their own."""
        if self._word_ends:
            # No token holds white space, so that spaces need not stay.
            cut = pc.replace_substring(pc.replace_substring(texts, " ", _CUT), "\n", _CUT)
        else:
            cut = pc.replace_substring(texts, " ", f"{_CUT} ")
            runs = pc.match_substring_regex(texts, r" (\s|$)")
            if pc.any(runs).as_py():
                # White space before a space belongs together unless a visible character follows.
                cut = pc.if_else(runs, pc.replace_substring_regex(pc.if_else(runs, texts, ""), r" ([^\s\x1f])", _CUT + r" \1"), cut)
        cut = pc.replace_substring_regex(cut, r"([a-z])([.,])", r"\1" + _CUT + r"\2")
        clash = pc.match_substring_regex(texts, self._uncut)
        if not pc.any(clash).as_py():
            return pc.split_pattern(cut, _CUT)
        pieces = pc.split_pattern(pc.if_else(clash, "", cut), _CUT)
        return pa.array([[t] if c else p for t, c, p in zip(texts.to_pylist(), clash.to_pylist(), pieces.to_pylist())], pa.large_list(pa.large_string()))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``end`` after each text, and where each text begins and ends. A null text is empty."""
        pieces = self._pieces(texts.cast(pa.large_string()).fill_null(""))
        coded = pieces.flatten().dictionary_encode()
        known = [*self._encoded(coded.dictionary.to_pylist()), np.array(end, self.dtype).tobytes()]
        stops = np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64)
        order = np.insert(coded.indices.to_numpy(zero_copy_only=False), stops, len(known) - 1)
        joined = pa.array(known, pa.large_binary()).take(pa.array(order))
        _, places, data = joined.buffers()
        places = np.frombuffer(places, np.int64)[: len(joined) + 1] // self.dtype.itemsize
        ends = places[np.concatenate(([0], stops + np.arange(1, len(stops) + 1)))]
        return np.frombuffer(data or b"", self.dtype)[: ends[-1]], ends


@functools.cache
def tokenizer(path: str) -> WordwiseTokenizer:
    """One per process, so that what it remembers serves all tasks there."""
    return WordwiseTokenizer(path)


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch``. After the last one, memory that Arrow no longer uses goes back to the system.

    Python workers live on, and would add it to what later tasks need.
    """
    yield from (batch.slice(a, rows) for a in range(0, batch.num_rows, rows))
    pa.default_memory_pool().release_unused()
