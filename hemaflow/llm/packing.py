"""Pack token sequences into as few fixed-length training sequences as possible.

The number of pieces of each length is all that packing depends on, so the packing is planned on
that histogram, whose size is the sequence length and not the number of documents. A configuration
is a multiset of lengths that fits into one sequence. The linear program over configurations asks
for the fewest sequences that hold every piece. Multiplicative weights solve it: a knapsack table
prices the configurations, the lengths that they hold too seldom gain weight, those held too often
lose it. The average solution is rounded down to whole sequences, and best fit packs the rest.
The prices also prove how many sequences are needed at least, which tells when to stop.
Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.llm.tokens import word_tokens
from hemaflow.session import cut_lineage

#: Most rounds of multiplicative weights, how strongly they correct the prices, and lengths served between corrections.
ROUNDS = 48
RATE = 0.2
PRICED = 24
#: A plan is good enough within this share of the fewest sequences possible; a doubling of rounds must gain as much.
GAP = 0.001
#: Pieces that are numbered in one task, about.
NUMBERED = 500_000

PIECES = "doc {}, piece int, start long, length int, crc long"


def _pieces(tokenizer_file: str, end_id: int, capacity: int, id_type: str):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, columns = [], ([], [], [], [])
            texts = (text.as_py() or "" for text in batch.column("text"))
            for row, found in enumerate(tokens.encode_all(texts)):
                ids = memoryview(found + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    for column, value in zip(columns, (piece, at // 4, len(part) // 4, zlib.crc32(part)), strict=True):
                        column.append(value)
            docs = batch.column("doc").take(pa.array(rows, pa.int64()))
            types = (pa.int32(), pa.int64(), pa.int32(), pa.int64())
            yield pa.record_batch(
                [docs, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc", "piece", "start", "length", "crc"],
            )

    return pieces, PIECES.format(id_type)


def knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to the capacity, the best total price of lengths that fit, and a length to take first.

    ``prices[l]`` is the price of length ``l``; the first length is 0 where none is worth taking.
    """
    best, first = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        totals = prices[1 : room + 1] + best[room - 1 :: -1]
        k = int(totals.argmax())
        best[room], first[room] = totals[k], k + 1
        if best[room - 1] >= totals[k]:
            best[room], first[room] = best[room - 1], 0
    return best, first


def _configurations(first: np.ndarray, lengths: np.ndarray) -> list[tuple[int, ...]]:
    """For every length a dearest configuration that holds it; that length comes first."""
    found = []
    for length in lengths.tolist():
        held, room = [length], len(first) - 1 - length
        while room:
            if first[room]:
                held.append(int(first[room]))
                room -= held[-1]
            else:
                room -= 1
        found.append(tuple(held))
    return found


def fractional_packings(counts: np.ndarray, rounds: int = ROUNDS, rate: float = RATE) -> Iterator[tuple[dict[tuple[int, ...], float], float]]:
    """Ever better solutions of the linear program, after 3, 6, 12 rounds and so on up to ``rounds``.

    Each says how often to use every configuration, and comes with the fewest sequences that the prices so
    far prove necessary. ``counts[l]`` is the number of pieces of length ``l``. A length's weight is the share
    of a sequence that it fills, times an exponential of how far it is held beyond its count so far.
    """
    lengths = np.flatnonzero(counts)[::-1]
    share = np.arange(len(counts)) / (len(counts) - 1)
    uses: dict[tuple[int, ...], float] = {}
    held, needed, check = np.zeros(len(counts)), 0.0, 3
    for done in range(1, rounds + 1):
        for batch in np.array_split(lengths, len(lengths) // PRICED + 1):
            surplus = held / np.maximum(done * counts, 1) - 1
            prices = np.where(counts > 0, share * np.exp(-rate * np.clip(surplus, -1, 20)), 0)
            best, first = knapsack(prices)
            # No sequence is worth more than the dearest configuration.
            needed = max(needed, float(counts @ prices / best[-1]))
            for config in _configurations(first, batch):
                # The length asks for what it lacks so far; the others in its configuration come along.
                times = (done * counts[config[0]] - held[config[0]]) / config.count(config[0])
                if times > 0:
                    name = tuple(sorted(config, reverse=True))
                    uses[name] = uses.get(name, 0) + times
                    for length in config:
                        held[length] += times
        if done == check or done == rounds:
            check *= 2
            yield {config: times / done for config, times in uses.items()}, needed


def round_packing(counts: np.ndarray, fractional: dict[tuple[int, ...], float]) -> list[tuple[tuple[int, ...], int]]:
    """Whole sequences from a fractional solution, rounded down, with the pieces left over packed by best fit."""
    left, plan = counts.astype(np.int64).copy(), []

    def use(config: tuple[int, ...], most: int) -> None:
        lengths, copies = np.unique(config, return_counts=True)
        times = int(min(most, (left[lengths] // copies).min()))
        if times > 0:
            left[lengths] -= times * copies
            plan.append((config, times))

    capacity = len(counts) - 1
    for config, times in sorted(fractional.items(), key=lambda x: (sum(x[0]), x[1], x[0]), reverse=True):
        if sum(config) == capacity and times >= 1:
            use(config, int(times))
    present = sorted(np.flatnonzero(left).tolist())
    while present:
        # Best fit: the longest piece left, then again and again the longest that still fits.
        config, room = [], capacity
        at = len(present) - 1
        while at >= 0:
            length = present[at]
            copies = min(room // length, int(left[length]))
            if copies:
                config += [length] * copies
                room -= length * copies
            at = min(at - 1, int(np.searchsorted(present, room, "right")) - 1)
        use(tuple(config), int(left.max()))
        present = [length for length in present if left[length]]
    return plan


def plan_packing(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Whole sequences that hold every piece once: (lengths in a sequence, number of such sequences).

    ``counts[l]`` is the number of pieces of length ``l``, for lengths from 0 (unused) to the capacity. The
    program is solved further until a plan is close to the fewest sequences possible or gains
    no more. No plan has more sequences than best fit alone.
    """
    plan = round_packing(counts, {})
    fewest = sum(times for _, times in plan)
    if not fewest:
        return plan
    for fractional, needed in fractional_packings(counts):
        before = fewest
        found = round_packing(counts, fractional)
        if (size := sum(times for _, times in found)) < fewest:
            plan, fewest = found, size
        if fewest <= np.ceil(needed - 1e-6) * (1 + GAP) or (before - fewest < GAP * before and size < (1 + GAP) * before):
            break
    return plan


class Places:
    """Where the pieces of each length go, looked up by length and number among the pieces of that length."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        keys, sequences, offsets, given, used = [], [], [], {}, 0
        for config, times in plan:
            offset = 0
            for length in config:
                keys.append((length << 48) + given.get(length, 0))
                given[length] = given.get(length, 0) + times
                sequences.append(used)
                offsets.append(offset)
                offset += length
            used += times
        order = np.argsort(np.array(keys, np.int64), kind="stable")
        self.keys = np.array(keys, np.int64)[order]
        self.sequences = np.array(sequences, np.int64)[order]
        self.offsets = np.array(offsets, np.int64)[order]

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length.astype(np.int64) << 48) + number
        at = np.searchsorted(self.keys, key, "right") - 1
        return self.sequences[at] + key - self.keys[at], self.offsets[at]


def _placed(places: Places, id_name: str, id_type: str):
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            sequence, offset = places.of(length, batch.column("number").to_numpy())
            yield pa.record_batch(
                [
                    batch.column("doc"),
                    batch.column("piece"),
                    batch.column("start"),
                    pa.array(length.astype(np.int64)),
                    batch.column("crc"),
                    pa.array(sequence),
                    pa.array(offset),
                ],
                [id_name, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    schema = f"piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return placed, f"`{id_name}` {id_type}, {schema}"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per piece of a document its place in a packed sequence.

    Returns (``id_column``, piece, start, length, ids_crc32, sequence_id, offset). A document's ids
    are its tokens without special ones and then ``end_id``; only documents beyond ``capacity``
    ids are cut, into pieces of that length and a last one. Pieces fill a sequence without gaps from
    offset 0. An empty or null text is its end id alone. Repeated rows and rows with a null id are
    packed like any others; other columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text"))
    id_type = texts.schema["doc"].dataType.simpleString()
    pieces = cut_lineage(texts.mapInArrow(*_pieces(tokenizer_file, end_id, capacity, id_type)))

    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]

    # Numbers within a length are given out by groups, so that a very common length is many tasks' work.
    groups = int(counts.max()) // NUMBERED + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("length", "part")
        .agg(F.count("*").alias("size"))
        .select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy("length", "part").orderBy("doc", "piece", "crc")
    numbered = (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["length", "part"])
        .select("doc", "piece", "start", "length", "crc", (F.col("first") + F.col("place")).alias("number"))
    )
    return numbered.mapInArrow(*_placed(Places(plan_packing(counts)), id_column, id_type))
