"""Fast exact tokenizing of whole batches with a word-level byte-pair tokenizer.

Such a tokenizer drops white space and never merges across it, so a text's ids
are its words' ids in a row. Each distinct word is encoded once per worker and
looked up afterwards, which spares the tokenizer most of its work.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

from casefeed.llm.words import find_words

#: Words and word pieces remembered by one worker before it starts afresh.
_MOST_WORDS, _MOST_PIECES = 1_000_000, 500_000
#: Words of these characters need no normalising but lower case.
_SIMPLE = re.compile(r"[!-~¡-ÿ]+")


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in the vocabulary's entries."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of documents, equal to those of the tokenizer in ``path``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.split = regex.compile(self._pattern())
        self.letters = _byte_letters()
        self.special = re.compile(
            b"|".join(re.escape(t.content.encode()) for t in self.whole.get_added_tokens_decoder().values()) or b"(?!)"
        )
        self._forget()

    def _pattern(self) -> str:
        """The expression that cuts words into pieces, as the tokenizer's file states it."""
        import json

        return json.loads(self.whole.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.pieces: dict[str, bytes] = {}
        self.pool, self.starts = array("I"), array("q", [0])

    def _encode(self, word: str) -> bytes:
        """The word's ids as unsigned 32-bit numbers, which take far less memory than a list."""
        if not _SIMPLE.fullmatch(word):
            return array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        ids = b""
        for piece in self.split.findall(word.lower()):
            if (found := self.pieces.get(piece)) is None:
                text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
                found = self.pieces[piece] = array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
            ids += found
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the documents lying one after another in ``data``, and their bounds per document."""
        if len(self.known) > _MOST_WORDS or len(self.pieces) > _MOST_PIECES:
            self._forget()
        raw = data.tobytes()
        if self.special.search(raw):  # special tokens are matched in the text as it stands, letter case included
            ids = [self.whole.encode(raw[a:b].decode(), add_special_tokens=False).ids for a, b in zip(offsets, offsets[1:])]
            return np.concatenate([np.array(i, dtype=np.uint32) for i in ids]), np.cumsum([0, *map(len, ids)])
        words = find_words(data, offsets)
        distinct, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        known, entry = self.known, np.empty(len(distinct), dtype=np.int64)
        for i, h in enumerate(distinct.tolist()):
            at = known.get(h)
            if at is None:
                at = known[h] = len(self.starts) - 1
                self.pool.frombytes(self._encode(raw[words.start[first[i]] : words.end[first[i]]].decode()))
                self.starts.append(len(self.pool))
            entry[i] = at
        pool, starts = np.array(self.pool, dtype=np.uint32), np.array(self.starts, dtype=np.int64)
        entry = entry[number]
        sizes = starts[entry + 1] - starts[entry]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = pool[np.arange(bounds[-1]) + np.repeat(starts[entry] - bounds[:-1], sizes)]
        return ids, bounds[words.bounds]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's own tokenizer for a file; it keeps the words it has met between tasks."""
    return WordTokenizer(path)
