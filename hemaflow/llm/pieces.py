"""SentencePiece encoding and decoding as joins with the piece table.

A text is cut into words where no piece reaches across: before spaces, and between letters and other
characters. Each distinct word is encoded once. Its substrings up to the longest piece's length are joined to the
piece table, and the pieces found are the edges of the word's lattice. A fold over the edges finds the path: as the
pieces come from byte-pair merges, it starts at single characters and takes the edge with the best
score that joins two neighbours, until none is left. Characters without a piece become their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hemaflow.llm.word_ids import BLOCK_CHARS, Block, _binary_column, copied, encode_by_words, packed, unpacked

SPACE = "▁"
#: Encoded words that a task gathers before it sends them back to their blocks.
GATHERED_WORDS = 250_000
#: Edges that are folded together, about, and the most characters of words that are.
FOLDED_EDGES = 100_000
SHORT = 32
#: A block of texts ends at so many distinct words: fewer blocks send fewer words twice.
BLOCK_WORDS = 600_000


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """The model's pieces: (id, piece, score, byte); ``byte`` is the two hexadecimal digits of a byte piece."""
    model = SentencePieceProcessor(model_file=model_file)
    rows = []
    for i in range(model.vocab_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = model.id_to_piece(i)
            rows.append((i, None, None, piece[3:5]) if model.is_byte(i) else (i, piece, float(model.get_score(i)), None))
    return spark.createDataFrame(rows, "id int, piece string, score double, byte string")


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), bool)


class PieceWords(Block):
    """Texts cut into words: spaces, and the letters or the other characters after them.

    With ``mixed`` pieces, which hold letters next to others, words end at spaces only.
    """

    slice_chars = 1 << 21  # the more texts are cut together, the fewer words are looked up again

    def __init__(self, name: int, mixed: bool):
        super().__init__(name)
        self.mixed = mixed

    def places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The encoder puts a space before each text that is not empty.
        texts = [f" {t}" if t else "" for t in texts]
        ends = np.cumsum([len(t) for t in texts])
        self.chars += int(ends[-1])
        text = "".join(texts).replace(SPACE, " ")
        data = text.encode()
        codes = np.frombuffer(data, np.uint8) if text.isascii() else np.frombuffer(text.encode("utf-32-le"), "<u4")
        filled = codes != ord(" ")
        begins = np.zeros(len(codes) + 1, bool)
        begins[1:-1] = filled[:-1] & ~filled[1:]
        if not self.mixed:
            letter = letters()[codes]
            begins[1:-1] |= filled[:-1] & (letter[:-1] != letter[1:])
        begins[0] = begins[ends] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(np.searchsorted(starts, np.r_[0, ends]))
        if len(codes) < len(data):
            widths = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
            starts = np.r_[0, np.cumsum(widths)][starts]
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
        words, numbers = words.dictionary_encode(), self.numbers
        # Texts come out of numpy faster than out of Arrow.
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = np.array([numbers.setdefault(w, len(numbers)) for w in distinct], "<u4")
        return sizes.astype(np.int32), found[words.indices.to_numpy()]

    @property
    def full(self) -> bool:
        return len(self.numbers) >= BLOCK_WORDS or self.chars >= BLOCK_CHARS


class Pieces:
    """The piece table in a task: how texts are cut, and the bytes of every id."""

    def __init__(self, pieces: DataFrame):
        rows = pieces.collect()  # the vocabulary
        known = [r.piece for r in rows if r.piece is not None]
        self.mixed = any(a != SPACE and a.isalpha() != b.isalpha() for p in known for a, b in zip(p, p[1:], strict=False))
        self.first_byte = next((r.id for r in rows if r.byte == "00"), 0)
        octets = [b""] * (max(r.id for r in rows) + 1)
        for r in rows:
            octets[r.id] = bytes.fromhex(r.byte) if r.piece is None else r.piece.replace(SPACE, " ").encode()
        self.letters, self.starts = np.frombuffer(b"".join(octets), np.uint8), np.cumsum([0, *map(len, octets)])

    def new_block(self, name: int) -> PieceWords:
        return PieceWords(name, self.mixed)

    def decoded(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of ids that end at ``ends``, without the space that the encoder put first."""
        found, piece_ends = copied(self.letters, self.starts, ids.astype(np.int64))
        ends = np.r_[0, piece_ends][ends]
        begins = np.r_[0, ends[:-1]]
        filled = ends > begins
        return _binary_column(np.delete(found, begins[filled]), ends - np.cumsum(filled)).cast(pa.string())


def merge_path(size: int, edges: dict[tuple[int, int], tuple]) -> list[tuple[int, int]]:
    """The pieces of a word of ``size`` characters, as begin and end: the best edge joins two neighbours first, the
    leftmost of equal ones. ``edges`` gives each edge's negative score first. The time grows with the edges only.
    """
    ends, begins = list(range(1, size + 1)), list(range(-1, size))  # of each piece by its begin; of the piece before
    waiting = [(edges[i, i + 2][0], i, i + 1, i + 2) for i in range(size - 1) if (i, i + 2) in edges]
    heapify(waiting)
    while waiting:
        _, begin, middle, end = heappop(waiting)
        if ends[begin] != middle or ends[middle] != end:
            continue
        ends[begin], ends[middle] = end, -1
        if end < size:
            begins[end] = begin
            if (begin, ends[end]) in edges:
                heappush(waiting, (edges[begin, ends[end]][0], begin, end, ends[end]))
        if begin and (begins[begin], end) in edges:
            heappush(waiting, (edges[begins[begin], end][0], begins[begin], begin, end))
    path, at = [], 0
    while at < size:
        path.append((at, ends[at]))
        at = ends[at]
    return path


def merge_together(sizes: np.ndarray, word: np.ndarray, begin: np.ndarray, end: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The paths of many short words at once, as ``merge_path`` finds them: the edges taken, and how many each word has.

    ``sizes`` are the words' characters; every edge has its word, begin, end and score. Each step joins the
    best two neighbours of every word that still has any.
    """
    count, widest, longest = len(sizes), int(sizes.max()), int((end - begin).max())
    far = widest + longest + 1
    edges = np.full((count, widest + 1, longest + 2), -1, np.int32)  # by word, begin and length; none has the last length
    edges[word, begin, end - begin] = np.arange(len(word))
    scores = np.r_[score, -np.inf]  # the last one, at -1, is for missing edges
    places = np.arange(widest + 1)
    inside = places < sizes[:, None]
    ends = np.where(inside, places + 1, far)  # of each piece by its begin
    befores = np.tile(places - 1, (count, 1))  # where the piece before begins
    gains = scores[edges[:, :, min(2, longest + 1)]]  # of joining a piece with the next one
    active = np.arange(count)
    while True:
        best = gains[active].argmax(1)
        going = gains[active, best] > -np.inf
        active, best = active[going], best[going]
        if not len(active):
            break
        middle = ends[active, best]
        stop = ends[active, middle]
        ends[active, best], inside[active, middle], gains[active, middle] = stop, False, -np.inf
        befores[active, stop] = best
        gains[active, best] = scores[edges[active, best, np.minimum(ends[active, stop] - best, longest + 1)]]
        left = best > 0
        rows, before = active[left], befores[active, best][left]
        gains[rows, before] = scores[edges[rows, before, np.minimum(stop[left] - before, longest + 1)]]
    rows, begins = np.nonzero(inside)
    return edges[rows, begins, ends[rows, begins] - begins], inside.sum(1)


def _by_block(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Words as (blocks, numbers, sizes, ids) in one row for each block: (block, size, words), see ``ids_of_words``."""
    none = np.zeros(0, np.int64)
    blocks, numbers, sizes, ids = (np.concatenate(c) for c in zip((none, none, none, none.astype("<u4")), *found, strict=True))
    order = np.lexsort((numbers, blocks))
    ids, ends = copied(ids, np.r_[0, np.cumsum(sizes)], order)
    blocks, numbers, ends = blocks[order], numbers[order], np.r_[0, ends]
    names, firsts = np.unique(blocks, return_index=True)
    lasts = [*firsts[1:].tolist(), len(blocks)]
    # Steps from one number to the next are small, which compresses well.
    words = [
        packed(np.concatenate([np.diff(numbers[a:b], prepend=0), np.diff(ends[a : b + 1]), ids[ends[a] : ends[b]]]))
        for a, b in zip(firsts.tolist(), lasts[: len(firsts)], strict=True)
    ]
    sizes = np.diff([*firsts, len(blocks)]).astype(np.int32)
    return pa.record_batch([pa.array(names), pa.array(sizes), pa.array(words, pa.binary())], ["block", "size", "words"])


def ids_of_words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block's words in the order of their numbers, and where each word's begin (and the last end)."""
    numbers, sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, "<u4")]
    for n, words in zip(rows.column("size").to_pylist(), rows.column("words").to_pylist(), strict=True):
        values = unpacked(words)
        numbers.append(np.cumsum(values[:n], dtype=np.int64))
        sizes.append(values[n : 2 * n].astype(np.int64))
        ids.append(values[2 * n :])
    offsets = np.r_[0, np.cumsum(np.concatenate(sizes))]
    found, ends = copied(np.concatenate(ids), offsets, np.argsort(np.concatenate(numbers)))
    return found, np.r_[0, ends]


def _whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The edges of many words at a time; none of the words goes on in the next table."""
    waiting, rows = [], 0
    for batch in batches:
        firsts = np.flatnonzero((batch.column("begin").to_numpy() == 0) & (batch.column("end").to_numpy() == 1))
        if rows + len(batch) >= FOLDED_EDGES and len(firsts):
            yield pa.Table.from_batches([*waiting, batch[: firsts[-1]]])
            waiting, rows, batch = [], 0, batch[firsts[-1] :]
        waiting.append(batch)
        rows += len(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _paths(edges: pa.Table, first_byte: int) -> tuple[np.ndarray, ...]:
    """The words of a table of edges as (blocks, numbers, sizes, ids); a size is the number of a word's ids."""
    block, number, begin, end, ids, score = (
        edges.column(c).fill_null(-1).to_numpy() for c in ("block", "number", "begin", "end", "id", "score")
    )
    # Here another word begins, or the same word comes from another block, which has no edges of its own.
    firsts = np.flatnonzero((begin <= 0) & (end <= 1))
    own = np.flatnonzero(begin[firsts] == 0)
    bounds = np.r_[firsts, len(begin)]
    sizes = end[bounds[own + 1] - 1]
    # Long words, and those with characters that have no piece, are merged one by one.
    alone = sizes > SHORT
    unknown = np.flatnonzero(edges.column("letter").is_valid().to_numpy())
    alone[np.searchsorted(firsts[own], unknown, "right") - 1] = True
    together, alone = np.flatnonzero(~alone), np.flatnonzero(alone)
    found, counts = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
    if len(together):
        rows, ends = copied(np.arange(len(begin)), bounds, own[together])
        word = np.repeat(np.arange(len(together)), np.diff(ends, prepend=0))
        path, lengths = merge_together(sizes[together], word, begin[rows], end[rows], score[rows])
        found.append(ids[rows[path]].astype("<u4"))
        counts.append(lengths)
    for w in alone.tolist():
        a, b = bounds[own[w]], bounds[own[w] + 1]
        letters = edges.column("letter")[a:b].to_pylist()
        places = zip(begin[a:b].tolist(), end[a:b].tolist(), strict=True)
        lattice = dict(zip(places, zip((-score[a:b]).tolist(), ids[a:b].tolist(), letters, strict=True), strict=True))
        path = []
        for edge in merge_path(int(sizes[w]), lattice):
            _, i, letter = lattice[edge]
            path += [i] if letter is None else [first_byte + x for x in letter.encode()]
        found.append(np.array(path, "<u4"))
        counts.append(np.array([len(path)]))
    counts = np.concatenate(counts)
    # Every place of a word gets the ids of the word before it that has edges.
    order = np.argsort(np.r_[together, alone])[np.cumsum(begin[firsts] == 0) - 1]
    ids, _ = copied(np.concatenate(found), np.r_[0, np.cumsum(counts)], order)
    return block[firsts], number[firsts], counts[order], ids


def _folded(first_byte: int):
    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words = [], 0
        for edges in _whole_words(batches):
            if len(edges):
                found.append(_paths(edges, first_byte))
                words += len(found[-1][0])
            if words >= GATHERED_WORDS:
                yield _by_block(found)
                found, words = [], 0
        yield _by_block(found)

    return folded


def encode_words(words: DataFrame, pieces: DataFrame, first_byte: int) -> DataFrame:
    """The piece ids of each word of (block, number, word), packed by block: (block, size, words), see ``ids_of_words``.

    Rows of one word are dealt to one task and follow each other. The first one is exploded into the word's lattice.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    named = F.translate("piece", SPACE, " ").alias("piece")
    known = F.broadcast(pieces.where("piece is not null").select("id", named, "score"))  # bounded by the vocabulary
    row = F.row_number().over(Window.partitionBy("word").orderBy("block"))
    begins = F.when(row == 1, F.sequence(F.lit(0), F.length("word") - 1)).otherwise(F.array(F.lit(-1)))
    spans = words.select("block", "number", "word", begins.alias("begins")).select("block", "number", "word", F.explode("begins").alias("begin"))
    ahead = F.when(F.col("begin") >= 0, F.substr("word", F.col("begin") + 1, F.lit(longest))).otherwise(" ")
    spans = spans.select("block", "number", "begin", ahead.alias("ahead"))
    sizes = spans.select("*", F.explode(F.sequence(F.lit(1), F.length("ahead"))).alias("size"))
    edges = sizes.withColumn("piece", F.substr("ahead", F.lit(1), F.col("size"))).join(known, "piece", "left").where("id is not null or size = 1")
    letter = F.when(F.col("id").isNull() & (F.col("begin") >= 0), F.translate("piece", " ", SPACE))
    return edges.select(
        "block", "number", "begin", (F.col("begin") + F.col("size")).alias("end"), "id", "score", letter.alias("letter")
    ).mapInArrow(_folded(first_byte), "block long, size int, words binary")


def encode_documents(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per document its piece ids and the text that they decode to: (doc_id, n_ids, ids, decoded).

    An empty or null text has no ids. Repeated rows are encoded each; other columns are ignored. The
    documents are read twice, so they must come from stored files or a checkpoint, whose order is fixed.
    """
    cut = Pieces(pieces)
    texts = docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("string").alias("text"))
    found = encode_by_words(texts, cut.new_block, lambda words: encode_words(words, pieces, cut.first_byte), cut, ids_of_words, lists=True)
    return found.select(F.col("doc").alias("doc_id"), F.size("ids").alias("n_ids"), "ids", "decoded")


def decode_documents(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per row of (doc_id, ids) with unique ids its text: (doc_id, text)."""
    octets = pieces.select(F.col("id"), F.coalesce("byte", F.hex(F.encode(F.translate("piece", SPACE, " "), "UTF-8"))).alias("octets"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "octets"))), lambda x: x["octets"]), "")
    found = (
        encoded.select("doc_id", F.posexplode_outer("ids").alias("at", "id"))
        .join(F.broadcast(octets), "id", "left")
        .groupBy("doc_id")
        .agg(joined.alias("octets"))
    )
    # The first space was put there by the encoder.
    return found.select("doc_id", F.substring(F.decode(F.unhex("octets"), "UTF-8"), 2, 2**31 - 1).alias("text"))
