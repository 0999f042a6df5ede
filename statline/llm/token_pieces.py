"""Token ids of whole texts by the tokenizers library, encoding each distinct piece once.

A byte-level tokenizer never joins characters across the start of a run of white space, nor a
letter and the comma or full stop after it, so a text may be cut there without changing its ids. Words repeat, so most pieces of a text have been met
before: only new ones are handed to the library, many joined to one text, and a text of any length costs no
more memory than its pieces. Tokenizers that cut texts otherwise encode them whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from itertools import accumulate, chain, count, islice, pairwise

import numpy as np

#: The Unicode characters of the class White_Space.
WHITE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: A word with the space before it, cut before a comma or full stop; or white space up to that space.
PIECE = re.compile(
    rf" ?[^\W\d_]+(?=[,.{WHITE}]|\Z)| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)

#: Pieces that are joined to one text at most.
JOINED = 200


def read_spec(path: str) -> str:
    """A tokenizer's ``.json`` file as text, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_size(spec: str) -> int:
    """One more than the largest id of the tokenizer."""
    return _size(json.loads(spec))


def _size(described: dict) -> int:
    added = [t["id"] for t in described.get("added_tokens") or []]
    return max([*described["model"]["vocab"].values(), *added]) + 1


class PieceEncoder:
    """Encodes texts with one tokenizer, remembering pieces up to ``memory`` characters.

    Each task makes its own, so that Python workers, which outlive tasks, keep nothing of it.
    """

    def __init__(self, spec: str, memory: int = 4_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(spec)
        cut = described.get("pre_tokenizer") or {}
        self.cuts = (
            cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space", True)
            and not described.get("normalizer")
        )
        added = [re.escape(t["content"]) for t in described.get("added_tokens") or []]
        self.added = re.compile("(" + "|".join(added) + ")") if added else None
        # The bytes that each id stands for: a byte-level vocabulary has one character per byte.
        self.widths = np.zeros(_size(described), np.int64)
        for token, number in described["model"]["vocab"].items() if self.cuts else ():
            self.widths[number] = len(token)
        self.memory = memory
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.characters = 0
        self.ids, self.ends = array("I"), array("q", [0])

    def pieces(self, text: str) -> list[str]:
        """The text cut where the tokenizer cuts it in any case."""
        if not self.cuts:
            return [text] if text else []
        if self.added is None or not self.added.search(text):
            return PIECE.findall(text)
        return [p for part in self.added.split(text) for p in ([part] if self.added.fullmatch(part) else PIECE.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each piece's index, and where each text's pieces end; look up ids and lengths by them."""
        cut = [self.pieces(t) for t in texts]
        if self.characters > self.memory:
            self._forget()
        known, before = self.known, len(self.known)
        index = np.fromiter(map(known.__getitem__, chain.from_iterable(cut)), np.int64, sum(map(len, cut)))
        new = list(islice(reversed(known), len(known) - before))[::-1]
        if new:
            ids, ends = self._encode_new(new)
            self.ends.frombytes((ends + len(self.ids)).tobytes())
            self.ids.frombytes(ids.tobytes())
            self.characters += sum(map(len, new))
        return index, np.fromiter(accumulate(map(len, cut)), np.int64, len(cut)), np.array(self.ends)

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and where each piece's ids end."""

        def encode(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        if self.cuts:
            # Before a space and a word a text is cut in any case, so such pieces can follow any other.
            first = [i for i, p in enumerate(pieces) if i % JOINED == 0 or p[0] != " " or p.isspace()]
            found = encode(["".join(pieces[a:b]) for a, b in pairwise([*first, len(pieces)])])
            ids = np.fromiter(chain.from_iterable(found), np.uint32)
            read = np.cumsum(self.widths[ids])
            wanted = np.cumsum([len(p.encode()) for p in pieces])
            last = np.searchsorted(read, wanted)
            if len(read) and read[-1] == wanted[-1] and (read[last] == wanted).all():
                return ids, last + 1
        # Added tokens, or bytes that the vocabulary lacks.
        found = encode(pieces)
        return np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([len(f) for f in found], dtype=np.int64)

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        index, last, ends = self.encode(texts)
        before = np.concatenate(([0], np.cumsum(ends[index + 1] - ends[index])))
        return np.diff(before[np.concatenate(([0], last))])

    def token_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text."""
        index, last, ends = self.encode(texts)
        lengths = ends[index + 1] - ends[index]
        before = np.concatenate(([0], np.cumsum(lengths)))
        at = np.arange(before[-1]) + np.repeat(ends[index] - before[:-1], lengths)
        return np.array(self.ids)[at], np.diff(before[np.concatenate(([0], last))])
