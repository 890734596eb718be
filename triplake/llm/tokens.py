"""Tokenizer ids of many texts at once, for use inside Arrow functions.

A text is cut where its tokens can't run on: before the one white-space byte
that stands in front of a word.  Every distinct piece is encoded once and
remembered, so the tokenizer sees the vocabulary of a corpus, not its length.
Texts for which the cuts aren't safe are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from triplake.llm import words

# White space beyond ASCII, which joins runs of ASCII white space.
_WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


class TextEncoder:
    """The ids or token counts that a tokenizer file gives for whole texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join([_WIDE_SPACE, *map(_literal, special)])
        self._memory = words.WordMemory(self._encode)

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        texts = [p.decode("utf-8") for p in pieces]
        return [
            e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and where those of each text begin (null: none)."""
        return self._collect(texts, with_ids=True)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has (null: none)."""
        return np.diff(self._collect(texts, with_ids=False)[1])

    def _collect(self, texts: pa.Array, with_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = np.flatnonzero(
            pc.match_substring_regex(texts, self._whole).to_numpy(zero_copy_only=False)
        )
        plain = texts
        if len(odd):
            keep = np.ones(len(texts), bool)
            keep[odd] = False
            plain = pc.if_else(pa.array(keep), texts, pa.scalar("", pa.large_string()))
        data, starts = words.text_bytes(plain)
        found: list[np.ndarray] = []
        totals = np.zeros(len(texts), np.int64)
        for low, high in words.windows(data, starts, words.SPACED):
            begin = _cuts(data, starts, low, high)
            end = np.append(begin[1:], high - low)
            if with_ids:
                values, sizes = self._memory.values(data[low:high], begin, end)
                found.append(values)
            else:
                sizes = self._memory.sizes(data[low:high], begin, end)
            text = np.searchsorted(starts, begin + low, side="right") - 1
            totals += np.bincount(text, weights=sizes, minlength=len(texts)).astype(np.int64)
        ids = np.concatenate(found) if found else np.zeros(0, np.uint32)
        if len(odd):
            whole = [self._encode([texts[int(i)].as_py().encode("utf-8")])[0] for i in odd]
            if with_ids:
                place = (np.cumsum(totals) - totals)[odd]
                sizes = [len(x) for x in whole]
                ids = np.insert(ids, np.repeat(place, sizes), np.concatenate(whole))
            totals[odd] = [len(x) for x in whole]
        return ids, np.append(0, np.cumsum(totals))


def _cuts(data: np.ndarray, starts: np.ndarray, low: int, high: int) -> np.ndarray:
    """Where the pieces of data[low:high] begin, counted from ``low``."""
    first, _ = words.word_spans(data, starts, words.SPACED, low, high)
    a, b = np.searchsorted(starts, (low, high))
    mark = np.zeros(high - low, bool)
    mark[first - (first > 0)] = True
    text_starts = starts[a:b] - low
    mark[text_starts[text_starts > 0] - 1] = False
    mark[text_starts] = True
    mark[0] = True
    return np.flatnonzero(mark)


def _literal(text: str) -> str:
    return "".join(c if c.isalnum() else "\\" + c for c in text)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker, with what it remembers."""
    return TextEncoder(path)
