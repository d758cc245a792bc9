"""Token ids of whole texts, computed piece by piece inside Spark tasks.

A tokenizer that splits a text at its spaces gives each piece the same ids wherever it stands, so a
worker encodes a new piece once and looks the rest up. Corpora repeat their words, which makes this
several times cheaper than encoding every text from scratch, with equal ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Spark already runs a task on every core; the tokenizer's own threads would only compete.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Pieces that a worker remembers at most, about 200 bytes each, and the longest of them. Longer ones (text
#: without spaces) hardly ever come again.
REMEMBERED_PIECES, LONGEST_PIECE = 400_000, 32
#: New pieces that are encoded as one text, which takes half the time of encoding each by itself.
TOGETHER = 200
#: A control character with an id of its own, which tells such pieces apart where spaces leave no trace.
_MARK = "\x01"

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Memory(dict):
    """The ids of pieces that a worker remembers, with what only the current texts need in ``passing``."""

    def __init__(self):
        super().__init__()
        self.passing = {}

    def __missing__(self, piece: str):
        return self.passing[piece]

    def add(self, found: dict) -> None:
        if len(self) < REMEMBERED_PIECES:
            self.update((p, ids) for p, ids in found.items() if len(p) <= LONGEST_PIECE)
        self.passing = found


class Encoder:
    """Ids of texts as little-endian 32-bit integers.

    ``joined_by_space`` tells how the tokenizer treats the space before a word: True if it belongs
    to the word's ids (byte-level vocabularies), False if white space is dropped. Control strings such as
    ``<|endoftext|>`` in a text get their own ids, as the tokenizer gives them by default, unless
    ``plain_control`` makes them ordinary text.
    """

    def __init__(self, path: str, joined_by_space: bool, plain_control: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_control
        self._joined = joined_by_space
        self._before = " " if joined_by_space else f" {_MARK} "
        # Ids that begin a piece: those with a space in them, or else the mark's.
        self._begins = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        if joined_by_space:
            space = self._tokenizer.encode(" ", add_special_tokens=False).tokens[0]
            self._begins[[i for token, i in self._tokenizer.get_vocab().items() if space in token]] = True
        else:
            self._begins[self._tokenizer.encode(_MARK, add_special_tokens=False).ids] = True
        self._pieces = _Memory()

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _ids_together(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece after a space, from one text that holds them all."""
        data, = self._ids([self._before + self._before.join(pieces)])
        begins = np.flatnonzero(self._begins[np.frombuffer(data, dtype="<u4")])
        if len(begins) != len(pieces):  # a piece holds the mark itself
            return self._ids([" " + p for p in pieces])
        ends = [*(4 * begins[1:]).tolist(), len(data)]
        starts = (4 * begins if self._joined else 4 * begins + 4).tolist()
        return [data[a:b] for a, b in zip(starts, ends)]

    def _learn(self, pieces: Iterable[str]) -> None:
        new = set(pieces).difference(self._pieces)
        # White space after the space belongs to a run that must not be cut: None sends such a
        # text to _whole().
        found = {p: None for p in new if not p or p[0].isspace()} if self._joined else {}
        new = list(new.difference(found))
        for k in range(0, len(new), TOGETHER):
            part = new[k:k + TOGETHER]
            found.update(zip(part, self._ids_together(part)))
        self._pieces.add(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, equal to those of the whole text encoded at once."""
        split = [(t if self._joined else t.replace("\n", " ")).split(" ") for t in texts]
        heads = self._ids([s.pop(0) for s in split]) if self._joined else [b""] * len(split)
        self._learn(chain.from_iterable(split))
        known, out = self._pieces.__getitem__, []
        for text, head, pieces in zip(texts, heads, split):
            try:
                out.append(head + b"".join(map(known, pieces)))
            except TypeError:
                out.append(self._whole(text))
        return out

    def _whole(self, text: str) -> bytes:
        return b"".join(self._ids(_BEFORE_SPACE.split(text)))


@lru_cache(maxsize=2)
def encoder(path: str, joined_by_space: bool, plain_control: bool = False) -> Encoder:
    """The worker's encoder for a tokenizer file, kept from one task to the next."""
    return Encoder(path, joined_by_space, plain_control)
