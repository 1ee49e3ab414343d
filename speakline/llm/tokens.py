"""Fast, exact encoding of many texts with the tokenizers library.

Two kinds of vocabulary are supported: byte-level BPE whose words carry their leading space, and
lower-cased BPE with word ends. Neither joins characters across the start of a word, so the ids of a
text are the ids of its space-led pieces, one after the other. Natural text repeats its pieces:
each distinct piece is encoded once per worker, and texts are put together from those ids with numpy.
Pieces with anything but plain Latin characters go through the library's whole pipeline.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core

MAX_PIECES, MAX_WORDS = 400_000, 100_000
"""How many a worker remembers before it forgets those not met since the last time: bounds its memory, not what is encoded."""

_LETTERS, _DIGITS, _PUNCTUATION = (
    r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff",
    r"0-9\xb2\xb3\xb9\xbc-\xbe",
    r"!-/:-@\[-`{-~\xa1-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7",
)
#: The split patterns of the two kinds, spelled out for plain Latin text.
SPACE_LED_WORDS = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[{_PUNCTUATION}]+|[ \n]+(?![^ \n])|[ \n]+"
)
BARE_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_DIGITS}]|[{_PUNCTUATION}]+")
_PLAIN = re.compile(r"[\n\x20-\x7e\xa1-\xac\xae-\xff]*").fullmatch
_WORD_AND_SIGN = re.compile(rf"( ?[{_LETTERS}]+)([{_PUNCTUATION}]?)").fullmatch
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies: itself, or the next free
    character from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(dict):
    """Ids of a word, as the bytes of unsigned 32-bit integers."""

    def __init__(self, model):
        super().__init__()
        self.model, self.letters, self.older = model, _byte_letters(), {}

    def __missing__(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is not None:
            self[word] = ids
            return ids
        found = self.model.tokenize(word.encode("utf-8").decode("latin-1").translate(self.letters))
        self[word] = ids = array("I", [t.id for t in found]).tobytes()
        return ids

    def age(self) -> None:
        """Forget the words that weren't asked for since the last call."""
        self.older = dict(self)
        self.clear()


class _New(list):
    """Pieces met since the last were encoded; `first` is the number of the first of them."""

    first = 0


class _Pieces(dict):
    """Numbers pieces in order of first appearance, together with another that shares the list of new ones."""

    def __init__(self, lead: str, new: _New):
        super().__init__()
        self.lead, self.new = lead, new

    def __missing__(self, piece: str) -> int:
        self[piece] = number = self.new.first + len(self.new)
        self.new.append(self.lead + piece)
        return number


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its length says, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class TextEncoder:
    """Encodes texts to ids equal to those of `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lower = self.tokenizer.normalizer is not None
        self.pattern = BARE_WORDS if self.lower else SPACE_LED_WORDS
        self.simple = _WORD_AND_SIGN if not any(map(_WORD_AND_SIGN, self.special)) else lambda piece: None
        self.words = _Words(self.tokenizer.model)
        self.new = _New()
        self.first, self.led = _Pieces("", self.new), _Pieces(" ", self.new)
        self.lengths, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.met = np.zeros(0, np.uint32), np.zeros(0, np.int32)  # `met`: in how many calls

    def _age(self) -> None:
        """Forget the pieces that were met in one call of `encode` only since the last time, and the rarer ones beyond half the limit."""
        often = np.argsort(-self.met, kind="stable")[: MAX_PIECES // 2]
        kept = np.sort(often[self.met[often] > 1])
        lengths = self.lengths[kept]
        self.ids = self.ids[_ranges(self.starts[kept], lengths)]
        self.lengths, self.starts, self.met = lengths, np.cumsum(lengths) - lengths, np.zeros(len(kept), np.int32)
        number = np.full(self.new.first, -1)
        number[kept] = np.arange(len(kept))
        number = number.tolist()
        self.new.first = len(kept)
        for pieces in (self.first, self.led):
            left = {piece: number[i] for piece, i in pieces.items() if number[i] >= 0}
            pieces.clear()
            pieces.update(left)

    def _encode_piece(self, piece: str) -> bytes:
        if found := self.simple(piece):  # most pieces are a word, with or without a sign after it
            word, sign = found.groups()
            ids = self.words[word.lower().lstrip(" ") if self.lower else word]
            return ids + self.words[sign] if sign else ids
        if not _PLAIN(piece) or any(s in piece for s in self.special):
            return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, np.uint32).tobytes()
        return b"".join(map(self.words.__getitem__, self.pattern.findall(piece.lower() if self.lower else piece)))

    def _learn(self) -> None:
        """Encode the pieces met for the first time."""
        if len(self.words) > MAX_WORDS:
            self.words.age()
        found = [self._encode_piece(p) for p in self.new]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.met = np.concatenate([self.met, np.zeros(len(found), np.int32)])
        self.new.first += len(found)
        self.new.clear()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(the ids of all texts in a row, how many each text has); a null text has none."""
        if self.new.first > MAX_PIECES:
            self._age()
        led, rows, counts = self.led.__getitem__, [], []
        for text in texts:
            if not text:
                counts.append(0)
                continue
            pieces = text.split(" ")
            if not self.lower and ("" in pieces or " \n" in text or not _PLAIN(text)):
                pieces = _SPACE_BEFORE_WORD.split(text)  # white space stays with what it follows
            rows.append(self.first[pieces[0]])
            rows.extend(map(led, pieces[1:]))
            counts.append(len(pieces))
        self._learn()
        rows = np.array(rows, np.int64)
        self.met[rows] += 1  # once, however often a piece is among them
        lengths = self.lengths[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[_ranges(self.starts[rows], lengths)], np.diff(ends[np.cumsum([0, *counts])])
