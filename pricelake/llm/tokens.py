"""Token ids of whole texts from a tokenizer file, with remembered words.

A tokenizer that splits at white space gives a word the same ids wherever it
stands.  Most words of a corpus come back again and again, so a Python worker
asks the tokenizer for a word once and finds it by its hash from then on.
Letters with ASCII punctuation behind them are two words to the tokenizer and
are kept apart here as well; anything else is encoded as it is written.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricelake.llm.words import TextBlock, text_blocks

TOKENIZER = "word_bpe_49k.json"
MAX_WORDS = 3_000_000
_punctuation = np.zeros(256, dtype=bool)
_punctuation[list(string.punctuation.encode())] = True


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for ``size[0]`` places, then the same for the next."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(size.sum())


class TokenEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``.

    Holds for tokenizers that drop white space and split letters from
    punctuation, as the one of ``TOKENIZER`` does.  ``hashes`` is sorted;
    ``place`` leads from it to ``start``, ``size`` and ``letters``, which
    describe the words in the order they were learnt.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.place = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.start, self.size = np.empty(0, np.int64), np.empty(0, np.int32)
        self.letters = np.empty(0, dtype=bool)
        self.ids = np.empty(1 << 20, dtype=np.uint16)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Take in new words with their sorted hashes."""
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        order = np.argsort(~letters, kind="stable")
        plain = [words[k] for k in order[:letters.sum()]]
        ids, size = [], np.empty(0, np.int64)
        if plain:
            encoded = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
            ids, size = encoded.ids, np.bincount(np.asarray(encoded.word_ids, dtype=np.int64))
            if len(size) != len(plain) or not size.all():  # a letter that normalises to several
                plain, ids, size = [], [], np.empty(0, np.int64)
        rest = self.tokenizer.encode_batch_fast([words[k] for k in order[len(plain):]],
                                                add_special_tokens=False)
        lists = [e.ids for e in rest]
        size = np.concatenate([size, np.fromiter(map(len, lists), np.int64, len(lists))])
        new = np.array(ids + [i for x in lists for i in x], dtype=np.uint16)
        used = int(self.start[-1] + self.size[-1]) if len(self.start) else 0
        while used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[used:used + len(new)] = new
        place = np.empty(len(words), dtype=np.int32)
        place[order] = len(self.start) + np.arange(len(words))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.place = np.insert(self.place, at, place)
        self.start = np.append(self.start, used + np.cumsum(size) - size)
        self.size = np.append(self.size, size.astype(np.int32))
        self.letters = np.append(self.letters, letters[order])

    def _find(self, block: TextBlock, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Index of each span's word, learnt now if it is new."""
        hashes, first, back = np.unique(block.span_hashes(start, end), return_index=True,
                                        return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        if not known.all():
            new = first[~known]
            data = block.data.tobytes()
            self._learn(hashes[~known], [data[s:e].decode() for s, e in
                                         zip(start[new].tolist(), end[new].tolist(), strict=True)])
            at = np.searchsorted(self.hashes, hashes)
        return self.place[at][back]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block in a row, and how many each text has."""
        if len(self.hashes) > MAX_WORDS:
            self._clear()
        start, end = block.words
        if not len(start):
            return np.empty(0, np.uint16), np.zeros(block.n_texts, np.int64)
        last = np.where(_punctuation[block.data], -1, np.arange(len(block.data)))
        core = np.maximum.accumulate(last)[end - 1] + 1
        core = np.where(core > start, core, end)
        word = self._find(block, start, core)
        tail = core < end
        whole = np.flatnonzero(tail & ~self.letters[word])
        if len(whole):
            word[whole] = self._find(block, start[whole], end[whole])
            tail[whole] = False
        pieces = np.repeat(word, 1 + tail)
        if tail.any():
            pieces[(np.cumsum(1 + tail) - 1)[tail]] = self._find(block, core[tail], end[tail])
        size = self.size[pieces].astype(np.int64)
        ends = np.append(0, np.cumsum(size))
        text = np.append(0, np.cumsum(1 + tail))[block.word_bounds]
        return self.ids[_ragged(self.start[pieces], size)], np.diff(ends[text])


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return TokenEncoder(path)


def token_lists(texts: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text followed by ``end_id``; a null text has no others."""
    for block in text_blocks(texts, block_bytes=1 << 21):
        ids, counts = encoder(path).encode(block)
        ends = np.cumsum(counts)
        closed = np.insert(ids, ends, np.uint16(end_id))
        yield from np.split(closed, (ends + np.arange(1, len(ends) + 1))[:-1])
