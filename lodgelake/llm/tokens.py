"""Fast, exact encoding of whole texts with a ``tokenizers`` vocabulary file.

Byte-level and word-level vocabularies encode each space-separated piece on its own, so a task
remembers the ids of the pieces it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_MARKS = r"[!-/:-@\[-`{-~]*"
_PLAIN = re.compile(rf"({_LETTERS})({_MARKS})(?:(\n)({_LETTERS})({_MARKS}))?")
_INSIDE_RUN = re.compile(r"\s \s")
_ASCII_RUNS = [f"{c} " for c in " \t\n\v\f\r\x1c\x1d\x1e\x1f"]
_RUN_START = re.compile(r"(?<!\s)(?= )")


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable bytes are
    themselves, the others follow in order from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    The strings of special tokens get the tokens' ids, or are ordinary text if ``plain_specials``.
    """

    def __init__(self, path: str, remembered: int = 900_000, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_specials
        specials = [] if plain_specials else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special_marks = {re.match("[^A-Za-z]*", s)[0] for s in specials}
        self._tokenize = self._tokenizer.model.tokenize
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = self.dtype.char
        self._remembered = remembered
        self._met = bytearray(1 << 23)
        self._after_space: dict[str, bytes] = {}
        self._alone: dict[str, bytes] = {}
        self._byte_letters = dict(enumerate(_byte_letters()))
        self._lowers = self._full("A") == self._full("a")
        self._space = self._byte_letters[32] if self._full(" a") != self._full("a") else ""

    def _full(self, text: str) -> bytes:
        return array(self._code, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, letters: str, space: str) -> bytes:
        if self._lowers:
            letters = letters.lower()
        if space == self._space and letters in self._after_space:
            return self._after_space[letters]
        mapped = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self._byte_letters)
        return array(self._code, [t.id for t in self._tokenize(space + mapped)]).tobytes()

    def _short(self, text: str) -> bytes:
        if text not in self._alone:
            self._alone[text] = self._full(text)
        return self._alone[text]

    def _learn(self, piece: str) -> bytes:
        """Ids of a piece that follows a space."""
        if piece.isalpha() and piece.isascii():
            return self._word(piece, self._space)
        plain = _PLAIN.fullmatch(piece)
        if not plain:
            return self._full(" " + piece)
        word, mark, line, next_word, next_mark = plain.groups()
        ids = self._word(word, self._space) + (self._short(mark) if mark else b"")
        if line:
            ids += self._short(line) + self._word(next_word, "") + (self._short(next_mark) if next_mark else b"")
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        if any(mark in text for mark in self._special_marks):
            return np.frombuffer(self._full(text), self.dtype)
        if text.isascii():
            text = text.lower() if self._lowers else text
            inside_run = any(pair in text for pair in _ASCII_RUNS)
        else:
            inside_run = _INSIDE_RUN.search(text)
        if inside_run:  # a space amid white space does not begin a piece
            first, *rest = _RUN_START.split(text)
            rest = [piece[1:] for piece in rest]
        else:
            first, *rest = text.split(" ")
        known = self._after_space
        found = list(map(known.get, rest))
        if None in found:
            new: dict[str, bytes] = {}
            i = found.index(None)
            found.append(None)
            while i < len(rest):
                piece = rest[i]
                found[i] = new[piece] = new.get(piece) or self._learn(piece)
                i = found.index(None, i)
            found.pop()
            if len(known) < self._remembered:  # most pieces never come again, so only the second time counts
                met = self._met
                for piece, ids in new.items():
                    slot = hash(piece) & 0x7FFFFF
                    if met[slot]:
                        known[piece] = ids
                    met[slot] = 1
        return np.frombuffer((self._full(first) if first else b"") + b"".join(found), self.dtype)

    def forget(self) -> None:
        """Let the remembered pieces go; tasks do so at their end, so that idle workers stay small."""
        self._after_space.clear()
        self._alone.clear()
        self._met = bytearray(len(self._met))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per vocabulary and worker process."""
    return TextEncoder(path)
