"""Fast whole-text encoding with a byte-pair tokenizer that drops white space and case.

Such a tokenizer treats the stretches between white space separately, so a text's ids are the
ids of its stretches in order. Stretches are found and hashed with numpy, and the ids of those
met before are copied from a table of fixed size. A new stretch is encoded by tiktoken, whose
merge loop is several times faster, over the same vocabulary with the end of a word as a byte
of its own; what it might normalise differently (control characters, characters beyond
Latin-1) goes through the tokenizer itself. Stretches are told apart by 64-bit hashes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from lakeshow.llm.shingles import slices, text_bytes, word_hashes

WORD_TOKENIZER = "word_bpe_49k.json"
SLOTS = 1 << 20  # stretches remembered, one for each value of the hash's last bits
POOL = 1 << 22  # their ids; when full, the table starts anew

_PLAIN = regex.compile("[\x02-ÿ]*").fullmatch
_ENCODERS: dict[str, WordEncoder] = {}


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for: printable bytes are
    themselves, the others follow from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


class WordEncoder:
    """Texts to ids, without special tokens, whose names in a text are ordinary text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {x["content"] for x in spec["added_tokens"]}
        symbols, end = _byte_of_symbol(), spec["model"]["end_of_word_suffix"]
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix(end)
                ranks[bytes(symbols[c] for c in word) + b"\0" * (word != token)] = i
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.merges = tiktoken.Encoding("words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        (self.marker,) = self.merges("\x01\0")
        self._forget()

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder of this Python process, kept between tasks."""
        if path not in _ENCODERS:
            _ENCODERS[path] = cls(path)
        return _ENCODERS[path]

    def _forget(self) -> None:
        self.keys, self.begin, self.length = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.uint32), np.zeros(SLOTS, np.uint32)
        self.pool, self.used = np.zeros(POOL, np.uint32), 0

    def learn(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new stretches in a row and how many each has. Plain ones are encoded in one
        call, parted by the id of a lone U+0001."""
        plain = [i for i, x in enumerate(new) if _PLAIN(x)]
        pieces = self.pieces(" \x01 ".join([new[i] for i in plain]).lower())
        ids = np.array(self.merges("\0".join(pieces) + "\0") if pieces else [], np.uint32)
        cuts = np.flatnonzero(ids == self.marker)
        ids, sizes = np.delete(ids, cuts), np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
        if len(plain) == len(new):
            return ids, sizes
        parts = [np.zeros(0, np.uint32)] * len(new)
        for i, part in zip(plain, np.split(ids, np.cumsum(sizes)[:-1])):
            parts[i] = part
        for i in set(range(len(new))).difference(plain):
            parts[i] = np.array(self.tokenizer.encode(new[i], add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.array([len(x) for x in parts])

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every row of a text column; null counts as empty."""
        data, offsets = text_bytes(column)
        for first, last in slices(offsets):
            hashes, start, end, before = word_hashes(data, offsets[first:last + 1])
            slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
            begin, length = self.begin[slot].astype(np.int64), self.length[slot].astype(np.int64)
            new = np.flatnonzero(self.keys[slot] != hashes)
            if len(new):
                unique, at = np.unique(hashes[new], return_index=True)
                ids, sizes = self.learn([data[a:b].tobytes().decode() for a, b in zip(start[new[at]].tolist(), end[new[at]].tolist())])
                if self.used + len(ids) > len(self.pool):
                    self.pool = np.concatenate([self.pool[:self.used], ids])
                self.pool[self.used:self.used + len(ids)] = ids
                begins = self.used + np.cumsum(sizes) - sizes
                which = np.searchsorted(unique, hashes[new])
                begin[new], length[new] = begins[which], sizes[which]
                slot = (unique & np.uint64(SLOTS - 1)).astype(np.int64)
                self.keys[slot], self.begin[slot], self.length[slot] = unique, begins, sizes
                self.used += len(ids)
            after = np.concatenate([[0], np.cumsum(length)])
            tokens = self.pool[np.repeat(begin - after[:-1], length) + np.arange(after[-1])]
            if self.used >= POOL:
                self._forget()
            cuts = after[before].tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield tokens[a:b]
