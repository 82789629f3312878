"""Word-level BPE ids of whole texts through one table of distinct words, and back to text.

The tokenizer lower-cases, drops white space and never merges across a word's end, so a text's ids
are those of its words, one after another. Every task numbers the words of its texts and sends each
distinct one to the word table, where it is encoded once for the whole corpus. The texts themselves
move as compressed word numbers. They meet the ids of their words again, which are then copied to
every place of the word. Decoding joins every id with its piece of the vocabulary.

The work is dealt out by blocks: texts of one task that share their word numbers. A block ends at
``BLOCK_WORDS`` distinct words or ``BLOCK_CHARS`` characters, so no task holds more than that at once.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from hemaflow.llm.tokens import UNITS
from hemaflow.llm.words import text_slices

BLOCK_WORDS = 300_000
BLOCK_CHARS = 1 << 25
#: Texts that are cut together, in characters, and the most word numbers that are compressed together (or one text's).
SLICE_CHARS = 1 << 19
SLICE_WORDS = 1 << 17
#: Runs of text whose words a task remembers.
REMEMBERED = 150_000

#: Characters of a text whose words cannot be told apart here: those that the tokenizer may compose, and special tokens.
OTHER = re.compile(r"[^\t\n\r\x20-\x7e¡-¬®-įı-ɏ]|<\|")


class LowerCaseWords:
    """Cuts a text into the words that the tokenizer encodes one by one."""

    def runs(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def words(self, run: str) -> list[str]:
        """The words in a run of text without spaces; it stays whole where it holds unusual characters."""
        if OTHER.search(run):
            return [run]
        return [run.lower()] if run.isalpha() else UNITS.findall(run.lower())


class Block:
    """Texts of one task with common word numbers."""

    cut = LowerCaseWords()
    slice_chars = SLICE_CHARS

    def __init__(self, name: int):
        self.name, self.chars, self.numbers = name, 0, {}
        self.runs: dict[str, bytes] = {}

    def _learn(self, runs: list[str]) -> None:
        if len(self.runs) > REMEMBERED:
            self.runs.clear()
        numbers = self.numbers
        for run in runs:
            if run not in self.runs:
                found = [numbers.setdefault(w, len(numbers)) for w in self.cut.words(run)]
                self.runs[run] = struct.pack(f"<{len(found)}I", *found)

    def places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many words each text has, and the numbers of all their words."""
        parts = []
        for text in texts:
            runs = self.cut.runs(text)
            try:
                found = [self.runs[r] for r in runs]
            except KeyError:
                self._learn(runs)
                found = [self.runs[r] for r in runs]
            parts.append(b"".join(found))
            self.chars += len(text)
        return np.array([len(p) // 4 for p in parts], np.int32), np.frombuffer(b"".join(parts), "<u4")

    @property
    def full(self) -> bool:
        return len(self.numbers) >= BLOCK_WORDS or self.chars >= BLOCK_CHARS


def _numbered(batches: Iterator[pa.RecordBatch], new_block: Callable[[int], Block]) -> Iterator[tuple[Block, pa.Array, np.ndarray, np.ndarray]]:
    """Slices of the texts with their block: ids of the texts, words in each, and the word numbers."""
    name = TaskContext.get().partitionId() << 32
    block = new_block(name)
    for batch in batches:
        docs, texts = batch.column("doc"), batch.column("text")
        first, slice_, chars = 0, [], 0
        for row in range(len(texts)):
            slice_.append(texts[row].as_py() or "")
            chars += len(slice_[-1])
            if chars >= block.slice_chars or row == len(texts) - 1:
                yield block, docs[first : row + 1], *block.places(slice_)
                first, slice_, chars = row + 1, [], 0
                if block.full:
                    block = new_block(block.name + 1)


def _dictionary(new_block: Callable[[int], Block]):
    def dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words of every block: (block, number, word)."""
        block, sent = None, 0
        for current, *_ in _numbered(batches, new_block):
            if current is not block:
                block, sent = current, 0
            words = list(islice(block.numbers, sent, None))
            numbers = np.arange(sent, sent + len(words), dtype=np.int32)
            sent += len(words)
            yield pa.record_batch([pa.array(np.full(len(words), block.name)), numbers, pa.array(words, pa.string())], ["block", "number", "word"])

    return dictionary


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers compressed with all lowest bytes first, then the next ones."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _texts(new_block: Callable[[int], Block]):
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as word numbers: (block, known, docs, sizes, places); ``known`` is how many numbers were given so far."""
        for block, docs, sizes, places in _numbered(batches, new_block):
            ends = np.r_[0, np.cumsum(sizes)]
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(ends[1:] // SLICE_WORDS)) + 1).tolist(), len(docs)]):
                yield pa.record_batch(
                    [
                        pa.array([block.name]),
                        pa.array([len(block.numbers)], pa.int32()),
                        pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), docs[a:b]),
                        pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), sizes[a:b]),
                        pa.array([packed(places[ends[a] : ends[b]])], pa.binary()),
                    ],
                    ["block", "known", "docs", "sizes", "places"],
                )

    return texts


def copied(values: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries ``values[offsets[p]:offsets[p + 1]]`` of all places one after another, and where each ends."""
    starts, sizes = offsets[places], offsets[places + 1] - offsets[places]
    ends = np.cumsum(sizes)
    if not len(ends):
        return values[:0], ends
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)], ends


def _encoded(tokenizer_file: str):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        last, last_ids = None, b""
        for batch in batches:
            # Equal words follow each other, so only the batch's first word can be known already.
            words = batch.column("word").dictionary_encode()
            distinct = words.dictionary.to_pylist()
            found = tokenizer.encode_batch_fast(distinct[distinct[:1] == [last] :], add_special_tokens=False)
            ids = [last_ids] * (distinct[:1] == [last]) + [np.array(e.ids, "<u4").tobytes() for e in found]
            if distinct:
                last, last_ids = distinct[-1], ids[-1]
            yield pa.record_batch(
                [batch.column("block"), batch.column("number"), pa.array(ids, pa.binary()).take(words.indices)], ["block", "number", "ids"]
            )

    return encoded


def word_table(dictionary: DataFrame, tokenizer_file: str) -> DataFrame:
    """The ids of each word of (block, number, word): (block, number, ids), each distinct word encoded once.

    Rows are dealt out and sorted by word, so that the rows of one word follow each other however many there are.
    """
    rows = dictionary.repartition("word").sortWithinPartitions("word")
    return rows.mapInArrow(_encoded(tokenizer_file), "block long, number int, ids binary")


def _binaries(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of binaries, and where each begins (and the last ends)."""
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def _binary_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.r_[0, ends].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


class Vocabulary:
    """The tokenizer's pieces by id, special tokens too, for decoding. Ids without a piece decode to nothing."""

    def __init__(self, tokenizer_file: str):
        ids = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
        pieces = [b""] * (max(ids.values()) + 2)
        for piece, i in ids.items():
            pieces[i] = f"{piece} ".encode()
        self.letters, self.starts = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])

    def decoded(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of ids that end at ``ends``: each id is joined with its piece, one space stands between pieces."""
        found, piece_ends = copied(self.letters, self.starts, np.minimum(ids, len(self.starts) - 2).astype(np.int64))
        return pc.binary_slice(_binary_column(found, np.r_[0, piece_ends][ends]), 0, -1).cast(pa.string())


def by_number(words: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block's (number, ids) in the order of the numbers, and where each word's begin (and the last end)."""
    words = words.take(np.argsort(words.column("number").to_numpy()))
    ids, offsets = _binaries(words.column("ids").combine_chunks())
    return ids.view("<u4"), offsets // 4


def _joined(vocabulary, ids_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], lists: bool):
    def joined(texts: pa.Table, words: pa.Table) -> pa.Table:
        """The texts of a block with the ids of every word put in its places, and what the ids decode to."""
        ids, offsets = ids_of(words)
        if max(texts.column("known").to_pylist(), default=0) != len(offsets) - 1:
            raise RuntimeError("the documents came in another order when they were read again; store them first")
        schema = pa.schema([("doc", texts.schema.field("docs").type.value_type), ("ids", pa.list_(pa.int32()) if lists else pa.binary()), ("decoded", pa.string())])
        batches = []
        for row in range(len(texts)):
            docs, sizes, places = (texts.column(c)[row] for c in ("docs", "sizes", "places"))
            found, ends = copied(ids, offsets, unpacked(places.as_py()).astype(np.int64))
            ends = np.r_[0, ends][np.cumsum(sizes.values.to_numpy())]
            if lists:
                column = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(found, pa.int32()))
            else:
                column = _binary_column(found, ends * 4)
            batches.append(pa.record_batch([docs.values, column, vocabulary.decoded(found, ends)], schema=schema))
        return pa.Table.from_batches(batches, schema)

    return joined


def encode_by_words(
    texts: DataFrame, new_block: Callable[[int], Block], word_table: Callable[[DataFrame], DataFrame], vocabulary, ids_of=by_number, lists: bool = False
) -> DataFrame:
    """Per row of (doc, text) the ids of its words and what they decode to: (doc, ids, decoded).

    ``new_block`` makes the blocks that cut texts into words, ``word_table`` turns (block, number, word) into rows
    of a block from which ``ids_of`` reads the ids of its words, and ``vocabulary`` decodes ids. Ids are
    little-endian 32-bit numbers, or lists of numbers if ``lists`` is set.
    """
    id_type = texts.schema["doc"].dataType.simpleString()
    words = word_table(texts.mapInArrow(_dictionary(new_block), "block long, number int, word string"))
    numbered = texts.mapInArrow(_texts(new_block), f"block long, known int, docs array<{id_type}>, sizes array<int>, places binary")
    return numbered.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        _joined(vocabulary, ids_of, lists), f"doc {id_type}, ids {'array<int>' if lists else 'binary'}, decoded string"
    )


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document (``id_column``, ids, decoded): its token ids, and the text that they decode to.

    ``ids`` holds little-endian 32-bit numbers; ``decode_ids`` tells how they are decoded.
    No special tokens are put around a text; those written in it count. A null text is empty and has no
    ids. Repeated rows and rows with a null id are encoded each; other columns are ignored; an empty
    table gives no rows. The documents are read twice, so they must come from stored files or a
    checkpoint, whose order is fixed.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text"))
    found = encode_by_words(texts, Block, lambda words: word_table(words, tokenizer_file), Vocabulary(tokenizer_file))
    return found.withColumnRenamed("doc", id_column)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The text of each row's ``ids`` as a new column ``decoded``, in place of any column of that name.

    Every id is joined with its piece; the vocabulary is small and goes to all tasks. The pieces stand in
    order with one space between them, which is how a tokenizer without a decoder of its own decodes.
    Ids without a piece are left out. Null or empty ids give an empty text.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("ids")):
                texts = vocabulary.decoded(data.view("<u4"), offsets[1:] // 4)
                yield pa.record_batch([*batch.slice(first, len(texts)).columns, texts], [*batch.schema.names, "decoded"])

    rows = encoded.drop("decoded")
    return rows.mapInArrow(decoded, StructType([*rows.schema.fields, StructField("decoded", StringType())]))
