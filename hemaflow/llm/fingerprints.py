"""Document fingerprints by one-permutation MinHash, in Spark's own expressions.

Every five-word shingle of a text is hashed once. The hash picks one of the bins, and each bin keeps
its smallest hash. A bin without shingles takes over another bin's value; which one depends on a
hash of the two bins alone, so similar texts borrow alike and every filled bin is as likely to lend
(optimal densification). Only the lowest bits of each bin are stored. Two fingerprints agree in a
bin with the probability of the texts' Jaccard similarity, plus chance agreement, which is
subtracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 5
#: Bins, a power of two; each stores 8 bits as two hexadecimal digits.
BIN_BITS = 7
BINS = 1 << BIN_BITS


def with_fingerprint(df: DataFrame, text: str, fingerprint: str) -> DataFrame:
    """``df`` with the fingerprint of the column ``text`` as 2 * BINS hexadecimal digits.

    Words are divided by ASCII white space and compared in lower case. A text with fewer than five
    words counts as one shingle; null texts and texts without words have an empty fingerprint.
    """
    words, hashes, kept, filled = (f"__{fingerprint}_{x}" for x in ("words", "hashes", "kept", "filled"))

    def bin_of(h: Column) -> Column:
        return F.shiftrightunsigned(h, 64 - BIN_BITS)

    def shingle(at: Column) -> Column:
        return F.xxhash64(F.slice(words, at, WIDTH))

    def lowest_of_bin(h: Column, at: Column) -> Column:
        return (at == 0) | (bin_of(h) != bin_of(F.get(hashes, at - 1)))

    def digits(bin_: Column) -> Column:
        # An empty bin takes the value that comes first in an order of this bin's own.
        order = F.transform(kept, lambda h: F.hash(bin_, bin_of(h)).cast("long") * 256 + F.pmod(h, F.lit(256)))
        place = F.array_position(filled, bin_)
        value = F.when(place > 0, F.get(kept, place.cast("int") - 1)).otherwise(F.array_min(order))
        return F.lpad(F.hex(F.pmod(value, F.lit(256))), 2, "0")

    count = F.size(words)
    places = F.when(count > 0, F.sequence(F.lit(1), F.greatest(count - WIDTH + 1, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return (
        df.withColumn(words, F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), ""))
        .withColumn(hashes, F.sort_array(F.transform(places, shingle)))
        .withColumn(kept, F.filter(hashes, lowest_of_bin))
        .withColumn(filled, F.transform(kept, bin_of))
        .withColumn(
            fingerprint,
            F.when(F.size(kept) == 0, "").otherwise(
                F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), digits), "")
            ),
        )
        .drop(words, hashes, kept, filled)
    )


def likeness(a: str, b: str) -> Column:
    """The estimated Jaccard similarity of two fingerprints, from 0 to 1; an empty one is only like another empty one."""
    same = F.size(
        F.filter(F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2)), lambda i: F.col(a).substr(i, F.lit(2)) == F.col(b).substr(i, F.lit(2)))
    )
    chance = 1 / 256
    estimate = F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
    return F.when((F.col(a) == "") | (F.col(b) == ""), (F.col(a) == F.col(b)).cast("double")).otherwise(estimate)


def with_next(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``df`` with values of the row next by ``key``; the last row gets those of the first.

    ``columns`` maps new names to columns. The rows are cut into ranges at keys taken from the table,
    and the first row of each range is also sent to the range before, so one shuffle suffices and no
    task sees more than a range. Rows with equal keys follow each other in any fixed order; a null
    key comes first. A single row is its own next.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = [i / ranges for i in range(ranges)]
    found = df.agg(F.min(key).alias("least"), F.percentile_approx(key, share, 100 * ranges).alias("cuts"), F.count("*").alias("n")).first()
    cuts = sorted({found["least"], *(found["cuts"] or [])} - {None})
    if not found["n"] or not cuts:
        return df.select("*", *(F.col(c).alias(name) for name, c in columns.items()))
    bounds = F.array(*(F.lit(c).cast(df.schema[key].dataType) for c in cuts))
    own = F.greatest(F.size(F.filter(bounds, lambda c: c <= F.col(key))), F.lit(1)) - 1
    opens = F.coalesce(F.array_contains(bounds, F.col(key)), F.lit(False))
    before = F.when(own == 0, len(cuts) - 1).otherwise(own - 1)
    spread = df.select("*", F.posexplode(F.when(opens, F.array(own, before)).otherwise(F.array(own))).alias("__sent", "__range"))
    following = Window.partitionBy("__range").orderBy("__sent", key, *(F.xxhash64(c) for c in columns.values()))
    return (
        spread.withColumns({name: F.lead(c).over(following) for name, c in columns.items()})
        .where("__sent = 0")
        .drop("__sent", "__range")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint, that of an edited copy, and how alike they and the next document's are.

    The edited copy keeps the first half of the text (the larger one) and takes as many characters
    as it lost from the start of the next document, by ascending doc_id, or all there are. Returns
    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next). A
    null text is empty; repeated rows follow each other; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    marked = with_next(
        with_fingerprint(texts, "text", "fingerprint"), "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"}
    ).select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    return with_fingerprint(marked, "edited", "edited_fingerprint").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
