"""Token ids of whole texts with a public tokenizer that drops white space."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarry.llm.words import slices, words_of

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a task remembers at most.
REMEMBERED = 400_000
#: Bytes of text encoded at once; the arrays for their ids take about 20 times as much memory.
ENCODED = 1 << 20
#: Latin letters, then end punctuation: the tokenizer splits these two apart and lower-cases the letters.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer's file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer's pre-tokens never cross white space, so the ids of a text are those of its words in
    order. Plain words go straight to the tokenizer's model; any other goes through all of its steps.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def _part(self, text: str) -> list[int]:
        if not text.isascii():
            text = "".join(map(self.letters.__getitem__, text.encode()))
        return [t.id for t in self.model.tokenize(text)]

    def word(self, word: str) -> bytes:
        """Ids of one word as 4-byte integers."""
        if plain := PLAIN.fullmatch(word):
            ids = self._part(plain[1].lower())
            if plain[2]:
                ids += self._part(plain[2])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text begins (one entry more than texts).
        ``end_id`` follows each text, an empty or null one too."""
        words = words_of(texts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        ids = []
        for w in words.distinct:
            if (found := self.known.get(w)) is None:
                found = self.known[w] = self.word(w)
            ids.append(found)
        n = len(texts)
        if end_id is not None:
            ids.append(array("I", [end_id]).tobytes())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        begin = np.cumsum(size) - size
        code, text = words.code.astype(np.int64), words.text
        if end_id is not None:
            last = np.searchsorted(text, np.arange(n), side="right")
            code, text = np.insert(code, last, len(ids) - 1), np.insert(text, last, np.arange(n))
        length = size[code]
        after = np.cumsum(length)
        total = int(after[-1]) if len(after) else 0
        out = flat[np.repeat(begin[code] - (after - length), length) + np.arange(total)]
        per_text = np.bincount(text, weights=length, minlength=n).astype(np.int64) if n else np.zeros(0, np.int64)
        return out, np.concatenate([[0], np.cumsum(per_text)])


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This process's encoder for a tokenizer definition, made once."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def encoded(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int | None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """For each slice of the batches: its rows, the ids of its ``text`` column and where each row's begin.

    The encoder and the words that it remembers go with the task, as the process stays for tasks that encode nothing."""
    own = WordEncoder(definition)
    for rows in slices(batches, "text", ENCODED):
        yield rows, *own.encode(rows.column("text"), end_id)
