"""Exact n-gram Jaccard join: classes of documents linked by a large share of common word shingles.

The join is a sparse matrix product of the document by shingle incidence matrix with its transpose,
computed only where the result can reach the threshold:

1. Equal shingle sets become one row of the matrix, so exact copies cost nothing further.
2. A set linked to another shares most of its shingles with it, hence many of its lowest hashes too.
   Counting how many of those occur in any other set discards nearly all rows.
3. Among the rest, two linked sets share one of their few rarest shingles. Sets connected by such
   shingles form a block.
4. Each block is multiplied in tiles of bounded size, which accumulate the overlap counts and keep
   the pairs that reach the bound given by the two set sizes. A tile returns only as many links as
   keep its sets connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.llm.components import connected_components
from hemaflow.llm.words import mixed, shingle_sets
from hemaflow.session import cut_lineage

#: Words in a shingle, and the least Jaccard similarity of a link in hundredths.
WIDTH = 5
PERCENT = 80
#: Sets on one side of a tile of the product.
TILE = 256
#: Shingles in at most this many sets of a tile are counted pair by pair, others by dense products.
SPARSE = 12
#: Columns of a dense product at a time.
SLAB = 4096
#: Up to so many candidates, their ids are broadcast, which saves moving the texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def least_overlap(n, percent: int):
    """The fewest common shingles that a set of ``n`` has with any set it links to."""
    return -(-percent * n // 100)


def _probe(n, percent: int):
    """Of a set's lowest hashes, how many a linked set must share beyond those it may lack."""
    return -(-n // 10) + 1


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set, equal for equal sets."""
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))])).astype(np.int64)[0])


def _sized(id_type: str, width: int):
    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_name(s)) for s in shingle_sets(batch.column("text"), width)]
            yield pa.record_batch(
                [batch.column("doc"), pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64())],
                ["doc", "n", "name"],
            )

    return sized, f"doc {id_type}, n long, name long"


def _lowest(width: int, percent: int):
    """Each distinct set's lowest hashes; copies met in the same task are left out."""

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            names, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for s in shingle_sets(batch.column("text"), width):
                name = set_name(s)
                if len(s) and name not in seen:
                    seen.add(name)
                    take = s[: len(s) - least_overlap(len(s), percent) + _probe(len(s), percent)]
                    keys.append(take.view(np.int64))
                    names.append(np.full(len(take), name))
            yield pa.record_batch([np.concatenate(keys), np.concatenate(names)], ["key", "name"])

    return lowest, "key long, name long"


def _whole_sets(width: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            names = pa.array([set_name(s) for s in sets], pa.int64())
            lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.record_batch([names, lists], ["name", "shingles"])

    return whole, "name long, shingles array<long>"


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common shingles of every two of a tile's sets."""
    k = len(sets)
    rows = np.repeat(np.arange(k), [len(s) for s in sets])
    keys = np.concatenate(sets)
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    common = np.zeros((k, k), np.float32)
    for size in np.unique(sizes[(sizes > 1) & (sizes <= SPARSE)]).tolist():
        cells = rows[starts[sizes == size][:, None] + np.arange(size)]
        for i in range(size):
            for j in range(i + 1, size):
                common += np.bincount(cells[:, i] * k + cells[:, j], minlength=k * k).reshape(k, k)
    common += common.T
    wide = np.flatnonzero(sizes > SPARSE)
    for first in range(0, len(wide), SLAB):
        some = wide[first : first + SLAB]
        part = np.zeros((k, len(some)), np.float32)
        columns = np.repeat(np.arange(len(some)), sizes[some])
        within = np.arange(len(columns)) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some])
        part[rows[np.repeat(starts[some], sizes[some]) + within], columns] = 1
        common += part @ part.T
    np.fill_diagonal(common, 0)
    return common.astype(np.int64)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among a tile's sets that connect exactly those which all of its links connect."""
    n = np.array([len(s) for s in sets])
    common = overlaps(sets)
    linked = 100 * common >= percent * (n[:, None] + n[None, :] - common)
    np.fill_diagonal(linked, False)
    found, fresh = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        queue = [root] if fresh[root] else []
        fresh[root] = False
        while queue:
            a = queue.pop()
            near = np.flatnonzero(linked[a] & fresh).tolist()
            fresh[near] = False
            found += [(a, b) for b in near]
            queue += near
    return found


def _tile_links(percent: int):
    def links(tile: pa.Table) -> pa.Table:
        names = tile.column("name").to_numpy()
        column = tile.column("shingles").combine_chunks()
        values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
        found = spanning_links([values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": names[a], "b": names[b]})

    return links, "a long, b long"


def linked_sets(texts: DataFrame, sized: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between different shingle sets, enough to connect all that are connected.

    ``texts`` has (doc, text), ``sized`` the (doc, n, name) of its sets.
    """
    by_key = Window.partitionBy("key")
    shared = (
        texts.select("text")
        .mapInArrow(*_lowest(width, percent))
        .withColumns({"low": F.min("name").over(by_key), "high": F.max("name").over(by_key)})
        .where("low != high")
        .select("key", "name")
        .distinct()
        .groupBy("name")
        .agg(F.count("*").alias("shared"))
    )
    sets = sized.where("n > 0 and doc is not null").groupBy("name").agg(F.min("doc").alias("doc"), F.max("n").alias("n"))
    smallest = F.ceil(F.lit(percent) * F.col("n") / 100)
    hopeful = sets.join(shared, "name").where(F.col("shared") >= F.least(F.ceil(smallest / 10) + 1, smallest))
    hopeful = cut_lineage(hopeful.select("doc"))
    if hopeful.count() <= BROADCAST_IDS:
        hopeful = F.broadcast(hopeful)
    whole = cut_lineage(
        texts.join(hopeful, "doc", "left_semi").select("text").mapInArrow(*_whole_sets(width)).dropDuplicates(["name"])
    )

    by_set = Window.partitionBy("name")
    rare = (
        whole.select("name", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
        .withColumn("sets", F.count("*").over(by_key))
        .where("sets > 1")
        .withColumns({"common": F.count("*").over(by_set), "place": F.row_number().over(by_set.orderBy("sets", "key"))})
        # Shingles of one set only come first in its order of rarity, and link nothing.
        .where(F.col("place") <= F.col("common") - F.ceil(F.lit(percent) * F.col("n") / 100) + 1)
    )
    near = rare.withColumn("low", F.min("name").over(by_key)).where("low != name").select("low", "name").distinct()
    blocks = connected_components(near).withColumnsRenamed({"node": "name", "component": "block"})

    tiles = F.ceil(F.col("size") / TILE).cast("int")
    own, other = F.pmod(F.xxhash64("name"), F.col("tiles")).cast("int"), F.col("other")
    dealt = (
        blocks.join(blocks.groupBy("block").agg(F.count("*").alias("size")), "block")
        .select("name", "block", tiles.alias("tiles"))
        .select("name", "block", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select("name", "block", F.least("own", other).alias("row"), F.greatest("own", other).alias("column"))
    )
    return whole.join(dealt, "name").groupBy("block", "row", "column").applyInArrow(*_tile_links(percent))


def similarity_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Per document (``id_column``, n_shingles, component_id): its class under links of ``percent`` similarity.

    Two documents link when their sets of distinct ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100, judged in whole numbers. ``component_id`` is the smallest id
    reachable by links, the document's own included. A text with fewer words counts as one
    shingle; an empty or null text has none and links with nothing. Repeated rows are copies of
    each other and each gets a row. A row with a null id has no class (null) and makes no link.
    Other columns are ignored, whatever their names. Sets are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text"))
    sized = cut_lineage(texts.mapInArrow(*_sized(texts.schema["doc"].dataType.simpleString(), width)))
    linked = connected_components(linked_sets(texts, sized, width, percent))
    labelled = sized.join(linked.withColumnRenamed("node", "name"), "name", "left").select(
        "doc", "n", F.coalesce("component", "name").alias("label")
    )
    least = labelled.where("n > 0 and doc is not null").groupBy("label").agg(F.min("doc").alias("least"))
    return labelled.join(least, "label", "left").select(
        F.col("doc").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc").isNotNull(), F.col("least")).otherwise(F.col("doc")).alias("component_id"),
    )
