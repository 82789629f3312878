"""Alignment of two tokenizers over a corpus: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes, a space and then the text. Where both end a token, a group ends. Most
groups hold one token of each with the same bytes. A table from the first vocabulary to the second
knows these pairs beforehand, so they are counted in vectors as long as the vocabulary. Only the
tokens of all other groups are linked pair by pair, and only those pairs are shuffled.

Every task encodes each distinct word of its block of texts once. It stores the texts as word numbers
with the words' tokens, and the block's distinct pairs with the number of texts that hold them. Summed
over the blocks, these are the counts of the corpus. Each block's texts then meet the counts of the
block's own pairs, so no task holds those of the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hemaflow.llm.word_ids import copied, packed, unpacked
from hemaflow.session import new_work_folder

#: A block of texts ends at so many characters or distinct words.
BLOCK_CHARS, BLOCK_WORDS = 1 << 25, 400_000
#: Texts aligned at a time, in characters.
SLICE_CHARS = 1 << 19

COLUMNS = ["block", "pair", "texts", "slice", "docs", "sizes", "places", "a", "b"]

#: Neither tokenizer joins what stands before such a space with what follows.
BREAK = re.compile(r"(?<=\S) ")


def _joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces, and where each begins (and the last ends)."""
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])


class Tokens:
    """The token ids of some words, one after another, and where each word begins (and the last ends)."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray):
        self.ids, self.starts = ids, starts

    @classmethod
    def of(cls, lists: list[list[int]]) -> Tokens:
        starts = np.cumsum([0, *map(len, lists)])
        return cls(np.fromiter(chain.from_iterable(lists), np.int64, starts[-1]), starts)

    @classmethod
    def unpacked(cls, data: bytes) -> Tokens:
        numbers = unpacked(data).astype(np.int64)
        return cls(numbers[numbers[0] + 1 :], np.r_[0, np.cumsum(numbers[1 : numbers[0] + 1])])

    def packed(self) -> bytes:
        """Number of words, the number of tokens of each, and the ids."""
        return packed(np.r_[len(self.starts) - 1, np.diff(self.starts), self.ids])

    def with_(self, more: Tokens) -> Tokens:
        return Tokens(np.r_[self.ids, more.ids], np.r_[self.starts, more.starts[1:] + self.starts[-1]])

    def at(self, places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at some places, and the number of ids of each text of so many words."""
        ids, ends = copied(self.ids, self.starts, places)
        return ids, np.diff(np.r_[0, ends][np.r_[0, np.cumsum(sizes)]])


class Tokenizers:
    """A byte-level tokenizer (A) and a SentencePiece model (B), with the bytes of their tokens."""

    def __init__(self, byte_level_file: str, model_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=model_file)
        # A byte-level piece writes printable bytes as themselves and the others, in order, from code point 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        a_pieces = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(a_pieces.values()) + 1)
        for piece, i in a_pieces.items():
            self.a_bytes[i] = bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
        self.b_bytes = []
        for i in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        self.a_size = np.array([len(p) for p in self.a_bytes])
        self.b_size = np.array([len(p) for p in self.b_bytes])
        ids = {piece: i for i, piece in reversed(list(enumerate(self.b_bytes)))}
        #: For each token of A the token of B with the same bytes, or -1.
        self.same = np.array([ids.get(piece, -1) for piece in self.a_bytes])
        self.splits = not any("▁" in self.b.id_to_piece(i).lstrip("▁") for i in range(self.b.vocab_size()))
        self.a_letters, self.b_letters = _joined(self.a_bytes), _joined(self.b_bytes)

    def words(self, text: str) -> list[str]:
        """The text cut before spaces, which are left out, where no token of either kind reaches across."""
        if not text:
            return []
        if not self.splits:
            return [text]
        return BREAK.split(text) if re.search(r"^ |\s ", text) else text.split(" ")

    def encode(self, words: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Both tokenizers' ids of " " and each word, and whether both keep the word's bytes."""
        spaced = [f" {w}" for w in words]
        a = [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        # The model puts its own space before a text, but not before nothing.
        b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode(words, num_threads=1)]
        whole, fits, tokens = [w.encode() for w in spaced], np.ones(len(words), bool), []
        ends = np.cumsum([len(w) for w in whole])
        for lists, (letters, starts) in ((a, self.a_letters), (b, self.b_letters)):
            found = Tokens.of(lists)
            data, token_ends = copied(letters, starts, found.ids)
            data, word_ends = data.tobytes(), np.r_[0, token_ends][found.starts]
            if data != b"".join(whole) or (word_ends[1:] != ends).any():
                fits &= [data[i:j] == w for i, j, w in zip(word_ends[:-1].tolist(), word_ends[1:].tolist(), whole, strict=True)]
            tokens.append(found)
        return *tokens, fits


@cache
def loaded(byte_level_file: str, model_file: str) -> Tokenizers:
    """The tokenizers, loaded once by each Python worker."""
    return Tokenizers(byte_level_file, model_file)


class Block:
    """Texts of one task with common word numbers, and the tokens of their words."""

    def __init__(self, tokenizers: Tokenizers, name: int):
        self.tokenizers, self.name, self.chars, self.numbers, self.slices = tokenizers, name, 0, {}, 0
        self.a, self.b, self.fits = Tokens.of([]), Tokens.of([]), np.zeros(0, bool)

    def add(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, Tokens, Tokens]:
        """Words in each text, the numbers of all of them, and the tokens of the words not seen before.

        Texts with a word whose bytes change have no words.
        """
        numbers, known = self.numbers, len(self.numbers)
        places = [np.array([numbers.setdefault(w, len(numbers)) for w in self.tokenizers.words(t)], "<u4") for t in texts]
        a, b, fits = self.tokenizers.encode(list(islice(numbers, known, None)))
        self.a, self.b, self.fits = self.a.with_(a), self.b.with_(b), np.r_[self.fits, fits]
        places = [p if self.fits[p].all() else p[:0] for p in places]
        self.chars += sum(map(len, texts))
        self.slices += 1
        return np.array([len(p) for p in places], np.int32), np.concatenate(places), a, b

    @property
    def full(self) -> bool:
        return len(self.numbers) >= BLOCK_WORDS or self.chars >= BLOCK_CHARS


class Aligned:
    """The groups and links of some texts, text by text, from the tokens of their words.

    ``pairs`` names each link that is not one of equal tokens by A's id times 2^32 plus B's.
    """

    def __init__(self, tokenizers: Tokenizers, sizes: np.ndarray, places: np.ndarray, a: Tokens, b: Tokens):
        (self.a, self.n_a), (self.b, self.n_b) = a.at(places, sizes), b.at(places, sizes)
        a_size, b_size = tokenizers.a_size[self.a], tokenizers.b_size[self.b]
        a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
        a_begin, b_begin = a_end - a_size, b_end - b_size
        meets = np.searchsorted(b_end, a_end)
        self.a_closes = b_end[meets] == a_end
        self.b_closes = np.zeros(len(self.b), bool)
        self.b_closes[meets[self.a_closes]] = True
        text = np.repeat(np.arange(len(sizes)), self.n_a)
        self.n_groups = np.bincount(text[self.a_closes], minlength=len(sizes))

        equal = self.a_closes & (b_begin[meets] == a_begin) & (tokenizers.same[self.a] == self.b[meets])
        rest = np.flatnonzero(~equal)
        first = np.searchsorted(b_end, a_begin[rest], "right")
        count = np.searchsorted(b_begin, a_end[rest]) - first
        ends = np.cumsum(count)
        partner = np.arange(count.sum()) + np.repeat(first - (ends - count), count)
        linked = np.repeat(rest, count)
        # Tokens of equal bytes may also overlap without covering each other; they count as the same pair.
        alike = tokenizers.same[self.a[linked]] == self.b[partner]
        self.equal = np.r_[self.a[equal], self.a[linked[alike]]]
        self.equal_text = np.r_[text[equal], text[linked[alike]]]
        self.pairs = (self.a[linked[~alike]] << 32) + self.b[partner[~alike]]
        self.pair_text = text[linked[~alike]]

    def groups(self) -> list[str]:
        """Per text its groups: ids of A, a bar, ids of B; commas between ids, semicolons between groups."""
        a_group = np.cumsum(self.a_closes) - self.a_closes
        b_group = np.cumsum(self.b_closes) - self.b_closes
        a_last = np.flatnonzero(self.a_closes) + 1
        b_first = np.r_[0, np.flatnonzero(self.b_closes) + 1]
        parts = np.empty(len(self.a) + len(self.b), object)
        for ids, closes, at, mark in (
            (self.a, self.a_closes, np.arange(len(self.a)) + b_first[a_group], "|"),
            (self.b, self.b_closes, np.arange(len(self.b)) + a_last[b_group], ";"),
        ):
            distinct, which = np.unique(ids * 2 + closes, return_inverse=True)
            parts[at] = np.array([f"{i // 2}{mark if i % 2 else ','}" for i in distinct.tolist()], object)[which]
        ends = np.cumsum(self.n_a + self.n_b)
        return ["".join(parts[end - size : end].tolist())[:-1] for end, size in zip(ends, self.n_a + self.n_b, strict=True)]


def _slices(texts: Iterator[str | None]) -> Iterator[list[str]]:
    slice_, chars = [], 0
    for text in texts:
        slice_.append(text or "")
        chars += len(slice_[-1])
        if chars >= SLICE_CHARS:
            yield slice_
            slice_, chars = [], 0
    if slice_:
        yield slice_


def _summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    keys, which = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return keys, np.bincount(which, np.concatenate([f[1] for f in found]), len(keys)).astype(np.int64)


def _per_text(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and in how many texts each is."""
    order = np.lexsort((texts, keys))
    keys, texts = keys[order], texts[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])][: len(keys)]
    return np.unique(keys[new], return_counts=True)


def _aligned_blocks(byte_level_file: str, model_file: str):
    def rows(doc: pa.DataType, count: int, **columns: object) -> pa.RecordBatch:
        """``count`` rows with these columns and nothing in the others."""
        types = [pa.int64()] * 3 + [pa.int32(), pa.list_(doc), pa.list_(pa.int32())] + [pa.binary()] * 3
        schema = pa.schema(zip(COLUMNS, types, strict=True))
        return pa.record_batch([columns.get(f.name, pa.nulls(count, f.type)) for f in schema], schema=schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = loaded(byte_level_file, model_file)
        vector = np.zeros(len(tokenizers.same), np.int64)
        block, found = Block(tokenizers, TaskContext.get().partitionId() << 32), []

        def pairs() -> pa.RecordBatch:
            keys, texts = _summed(found)
            return rows(doc, len(keys), block=np.full(len(keys), block.name), pair=keys, texts=texts)

        doc = None
        for batch in batches:
            doc, row = batch.column("doc").type, 0
            for texts in _slices(t.as_py() for t in batch.column("text")):
                sizes, places, a, b = block.add(texts)
                aligned = Aligned(tokenizers, sizes, places, block.a, block.b)
                ids, count = _per_text(aligned.equal, aligned.equal_text)
                vector[ids] += count
                found.append(_per_text(aligned.pairs, aligned.pair_text))
                if len(found) > 20:
                    found = [_summed(found)]
                docs = batch.column("doc").slice(row, len(texts))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), column) for column in (docs, pa.array(sizes))]
                data = {"places": packed(places), "a": a.packed(), "b": b.packed()}
                yield rows(
                    doc,
                    1,
                    block=pa.array([block.name]),
                    slice=pa.array([block.slices], pa.int32()),
                    docs=lists[0],
                    sizes=lists[1],
                    **{name: pa.array([value]) for name, value in data.items()},
                )
                row += len(texts)
                if block.full:
                    yield pairs()
                    block, found = Block(tokenizers, block.name + 1), []
        if found:
            yield pairs()
        if vector.any():
            # Pairs of equal tokens belong to no block: one count for each token of A.
            yield rows(doc, np.count_nonzero(vector), pair=np.flatnonzero(vector), texts=vector[vector > 0])

    return blocks


def _measured(byte_level_file: str, model_file: str, equal_counts: np.ndarray, highest: np.ndarray):
    """Per text of a block its groups and what its links count, from the counts of the block's pairs."""

    def measured(texts: pa.Table, counts: pa.Table) -> pa.Table:
        tokenizers = loaded(byte_level_file, model_file)
        order = np.argsort(pairs := counts.column("pair").to_numpy())
        pairs, counts = np.r_[pairs[order], -1], np.r_[counts.column("count").to_numpy()[order], 0]
        a, b, batches = Tokens.of([]), Tokens.of([]), []
        for row in np.argsort(texts.column("slice").to_numpy()).tolist():
            docs, sizes, places, new_a, new_b = (texts.column(c)[row] for c in ("docs", "sizes", "places", "a", "b"))
            a, b = a.with_(Tokens.unpacked(new_a.as_py())), b.with_(Tokens.unpacked(new_b.as_py()))
            aligned = Aligned(tokenizers, sizes.values.to_numpy(), unpacked(places.as_py()).astype(np.int64), a, b)
            ids = np.r_[aligned.equal, aligned.pairs >> 32]
            count = np.r_[equal_counts[aligned.equal], counts[np.searchsorted(pairs[:-1], aligned.pairs)]]
            text, size = np.r_[aligned.equal_text, aligned.pair_text], len(docs.values)
            sums = np.zeros(size, np.int64)
            np.add.at(sums, text, count)
            columns = [
                docs.values,
                aligned.n_a,
                aligned.n_b,
                aligned.n_groups,
                np.bincount(text, minlength=size),
                np.bincount(text[count == highest[ids]], minlength=size),
                sums,
                pa.array(aligned.groups(), pa.string()),
            ]
            batches.append(pa.record_batch(columns, ["doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]))
        return pa.Table.from_batches(batches)

    return measured


def align_tokens(
    docs: DataFrame, byte_level_file: str, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document how the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) cover its bytes.

    Returns (``id_column``, n_a, n_b, n_groups, n_links, n_best, count_sum, groups). Links are the pairs
    of an A and a B token that overlap; the count of a pair of ids is the number of documents that
    hold it linked. ``n_best`` links have the highest count of their A id, ``count_sum`` adds up the
    counts of all links. ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty or whose bytes a tokenizer changes have no tokens: zeros and an empty
    ``groups``. Repeated rows count as documents each. Other columns are ignored, an empty table gives no
    rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_column}`").alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text"))
    id_type = texts.schema["doc"].dataType.simpleString()
    schema = f"block long, pair long, texts long, slice int, docs array<{id_type}>, sizes array<int>, places binary, a binary, b binary"
    folder = new_work_folder(spark, "aligned-blocks")
    texts.mapInArrow(_aligned_blocks(byte_level_file, model_file), schema).write.parquet(folder)
    blocks = spark.read.schema(schema).parquet(folder)

    size = Tokenizer.from_file(byte_level_file).get_vocab_size(with_added_tokens=True)
    equal_counts = np.zeros(size, np.int64)
    for pair, count in blocks.where("block is null").groupBy("pair").agg(F.sum("texts")).collect():  # the vocabulary at most
        equal_counts[pair] = count
    irregular = blocks.where("block is not null and pair is not null")
    highest = equal_counts.copy()
    sums = irregular.groupBy("pair").agg(F.sum("texts").alias("count"))
    for a, count in sums.groupBy(F.shiftright("pair", 32)).agg(F.max("count")).collect():  # the vocabulary at most
        highest[a] = max(highest[a], count)

    counted = irregular.select("block", "pair", F.sum("texts").over(Window.partitionBy("pair")).alias("count"))

    numbered = blocks.where("slice is not null").drop("pair", "texts")
    found = numbered.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        _measured(byte_level_file, model_file, equal_counts, highest),
        f"doc {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    )
    return found.withColumnRenamed("doc", id_column)
