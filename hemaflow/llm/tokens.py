"""Token ids of whole texts, with each distinct word tokenized once per Python worker."""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Distinct words, and units of words, remembered at a time; the memory of a Python worker is bounded by it.
REMEMBERED = 400_000

#: How the tokenizer splits lower-cased text into units that merge on their own.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: Texts with other characters, which the tokenizer may compose, or with special tokens are split at spaces only.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7e¡-¬®-įı-ɏ‐-‧‰-⁞₠-₿]")
#: Texts whose units are looked up together, in characters; the memory of a task grows with it.
SLICE_CHARS = 1 << 21


@cache
def kinds() -> np.ndarray:
    """Of each 16-bit code point: 0 for white space, 1 for letters, 2 for digits, and 3 for all others."""
    found = {"L": 1, "N": 2}
    return np.array([0 if (c := chr(i)).isspace() else found.get(unicodedata.category(c)[0], 3) for i in range(1 << 16)], np.uint8)


def units_of(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All units of the texts as ``UNITS`` finds them, in UTF-16, and where each text's begin (and the last end)."""
    # The line feeds end every text's last unit, and let three characters after any apostrophe be read.
    data = "\n".join([*texts, "\n\n\n"]).lower().encode("utf-16-le")
    codes = np.frombuffer(data, "<u2")
    kind = kinds()[codes]
    begins = kind == 2
    begins[0] = True
    begins[1:] |= kind[1:] != kind[:-1]
    # An apostrophe takes these endings along, unless it follows another sign.
    marks = np.flatnonzero(codes == ord("'"))
    marks = marks[begins[marks]]
    one, two = codes[marks + 1], codes[marks + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    begins[marks[short | long] + 1] = False
    begins[marks[short] + 2] = True
    begins[marks[long] + 3] = True
    filled = kind > 0
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    firsts = np.searchsorted(np.flatnonzero(begins & filled), firsts)
    letters = codes[filled]
    starts = np.r_[np.flatnonzero(begins[filled]), len(letters)] * 2
    units = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(letters)])
    return units.dictionary_encode(), firsts


class Remembered(dict):
    """Results of a function by its argument, each computed when it is first asked for."""

    def __init__(self, function: Callable[[str], bytes]):
        self.function = function

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.function(word) if word else b""
        return found


class WordTokens:
    """Encodes with a tokenizer that lower-cases, drops white space and never merges across it.

    Such a tokenizer gives a text the ids of its words, one after another. Words of Latin letters
    are split here and given to the merge table directly; any other word takes the tokenizer's own way.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        # The byte alphabet in byte order; the two halves of a two-byte character are looked up in it.
        split = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: split.pre_tokenize_str(chr(c))[0][0] for c in range(0x21, 0x250)}
        # Rare words, such as numbers and names, are mostly made of units that others have too.
        self.words, self.units = Remembered(self.word), Remembered(self.unit)

    def word(self, word: str) -> bytes:
        # Special tokens, which all hold "<|", are found by the tokenizer before it splits.
        if word.isprintable() and max(word) < "ɐ" and "<|" not in word:
            units = UNITS.findall(word.lower())
            if word.isascii() or all(max(u) < "ɐ" for u in units):
                return b"".join(map(self.units.__getitem__, units))
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def unit(self, unit: str) -> bytes:
        if unit.isascii() or max(unit) < "ɐ":
            ids = [t.id for t in self.model.tokenize(unit.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(unit, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def forget(self) -> None:
        for known in (self.words, self.units):
            if len(known) > REMEMBERED:
                known.clear()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        self.forget()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def encode_all(self, texts: Iterator[str]) -> Iterator[bytes]:
        """The ids of each text, as ``encode`` gives them; texts are taken together to look up equal units once."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(text)
            chars += len(text)
            if chars >= SLICE_CHARS:
                yield from self._together(waiting)
                waiting, chars = [], 0
        yield from self._together(waiting)

    def _together(self, texts: list[str]) -> Iterator[bytes]:
        self.forget()
        usual = [not UNUSUAL.search(t) and "<|" not in t for t in texts]
        units, firsts = units_of([t for t, u in zip(texts, usual, strict=True) if u])
        _, ends, letters = units.dictionary.buffers()
        letters = letters.to_pybytes().decode("utf-16-le") if letters else ""
        ends = (np.frombuffer(ends, np.int64)[: len(units.dictionary) + 1] // 2).tolist()
        known = pa.array([self.units[letters[a:b]] for a, b in pairwise(ends)], pa.large_binary())
        _, ends, ids = known.take(units.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[firsts].tolist() if len(units) else [0] * len(firsts)
        places = pairwise(ends)
        ids = memoryview(ids or b"")
        for text, together in zip(texts, usual, strict=True):
            if together:
                a, b = next(places)
                yield ids[a:b].tobytes()
            else:
                yield self.encode(text)


@cache
def word_tokens(tokenizer_file: str) -> WordTokens:
    """The encoder of a tokenizer file; a Python worker keeps it and its words for the next tasks."""
    return WordTokens(tokenizer_file)
