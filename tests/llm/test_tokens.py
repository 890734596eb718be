"""Ids and counts taken piece by piece equal those of whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from triplake.llm import tokens, words


def _texts() -> list[str | None]:
    # Made up for the test: every kind of white space, marks and special strings.
    rng = random.Random(7)
    parts = [
        " ", "  ", "\n", "\n\n", "\t", " \n ", " ", "　", "\r\n", "a", "The", "don't", "é",
        "é", "́", "123", "!!", "...", "<|endoftext|>", "<|ENDOFTEXT|>", "漢字", "ß", "'s", "İ",
        "\x1c", "\x0b",
    ]
    mixed = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(600)]
    return ["", None, " ", "\n", "x " * 5000, "y" * 3000, *mixed]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("window", [64, 1 << 20])
def test_pieces_equal_whole_texts(name, window, monkeypatch):
    monkeypatch.setattr(words, "WINDOW_BYTES", window)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = _texts()
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoder = tokens.TextEncoder(path)
    ids, starts = encoder.ids(pa.array(texts))
    got = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)]
    for text, a, b in zip(texts, got, expected, strict=True):
        assert a == b, repr(text)
    assert np.array_equal(encoder.counts(pa.array(texts)), [len(e) for e in expected])


def test_memory_of_long_pieces_is_bounded():
    # Text without spaces, whose pieces never come back.
    memory = words.WordMemory(lambda pieces: [list(p) for p in pieces], limit=1000)
    for i in range(50):
        data, _ = words.text_bytes(pa.array([f"{i}-" + "x" * 997]))
        values, sizes = memory.values(data, np.array([0]), np.array([len(data)]))
        assert values.tolist() == data.tolist() and sizes.tolist() == [len(data)]
        assert len(memory._values) <= 4 * 1000 + len(data)
