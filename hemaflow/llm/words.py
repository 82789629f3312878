"""Word shingles of whole texts, hashed with numpy straight from Arrow buffers.

A word is a run of bytes other than space and the controls 0x09-0x0D; A-Z count
as a-z. Everything works on UTF-8 bytes, where no other character holds these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_LETTER = mixed(np.arange(1, 257, dtype=np.uint64))
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column: index of the first text, bytes, and where each text starts and the last ends.

    Null texts are empty. A text is never split, so one beyond the slice size is a slice of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the concatenated texts, and the index of each text's first word (and an end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = firsts[firsts > 0] - 1
    ends[lasts] = inside[lasts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Each letter and its place in the word give one random value, so long regular words differ too.
    lengths = stops - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = mixed(_LETTER[data[inside]] + place.astype(np.uint64) * _PLACE)
    hashes = np.add.reduceat(values, np.cumsum(lengths) - lengths) if len(starts) else values
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct hashed shingles of ``width`` words, ascending.

    A text with fewer words has its whole word sequence as the only shingle; one without words has none.
    """
    step = np.uint64(0xD6E8FEB86659FD93)
    for _, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        windows = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            windows = windows * step + words[k : k + len(windows)]
        windows = mixed(windows)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(windows[a : b - width + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for w in words[a:b]:
                    whole = mixed(np.array([whole]) + w)[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
