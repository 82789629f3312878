"""The similarity join against comparing every two documents."""

import os
import random
import re

import pytest

from hemaflow.llm.jaccard import similarity_classes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    """(doc_id, number of shingles, smallest linked id) of each (doc_id, text), by all pairs."""
    sets = [(d, shingles(t)) for d, t in rows]
    label = list(range(len(sets)))
    where = {}
    for i, (_, s) in enumerate(sets):
        for x in s:
            where.setdefault(x, []).append(i)

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, (_, s) in enumerate(sets):
        for j in {j for x in s for j in where[x] if j < i}:
            t = sets[j][1]
            if 100 * len(s & t) >= 80 * len(s | t):
                label[root(i)] = root(j)
    least = {}
    for i, (d, _) in enumerate(sets):
        least[root(i)] = min(d, least.get(root(i), d))
    return sorted((d, len(s), least[root(i)]) for i, (d, s) in enumerate(sets))


def classes(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, similarity_classes(docs).collect()))


def test_edited_copies_passages_and_short_texts(spark):
    rnd = random.Random(7)
    vocabulary = [f"w{i}" for i in range(4000)]
    passage = rnd.choices(vocabulary, k=60)
    rows = []
    for group in range(12):
        base = rnd.choices(vocabulary, k=rnd.choice([5, 9, 40, 300]))
        for _ in range(rnd.choice([1, 2, 30])):
            words = list(base)
            for _ in range(rnd.randrange(0, max(2, len(base) // 30))):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            if group % 3 == 0:
                words += passage
            rows.append(" ".join(words))
    rows += ["", " \n", "One", "one", "one two", "a b c d e", "A B\tc d  e", "a b c d e f", "Été Été", None]
    rows = [(100 + 7 * i % 997, t) for i, t in enumerate(rows)]
    assert classes(spark, rows) == brute_force(rows)


def test_a_group_larger_than_a_tile_of_the_product(spark):
    rnd = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(700):
        words = list(base)
        for _ in range(rnd.randrange(5)):
            words[rnd.randrange(120)] = f"x{rnd.random()}"
        rows.append((i, " ".join(words)))
    assert classes(spark, rows) == brute_force(rows)


def test_long_regular_words_are_told_apart(spark):
    # Two made-up words of 2,048 letters: the second has a and b swapped.
    first = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    second = first.translate(str.maketrans("ab", "ba"))
    rows = [(1, f"{first} w x y z {second} w x y z"), (2, f"{first} w x y z"), (3, f"{second} w x y z"), (4, first), (5, second)]
    assert classes(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    text = "the same words stand in this text again"
    docs = spark.createDataFrame(
        [(1, text, 5), (1, text, 6), (None, text, 7), (3, None, 8), (4, "other", 9)], "doc_id long, text string, n long"
    )
    got = sorted(map(tuple, similarity_classes(docs).collect()), key=str)
    assert got == sorted([(1, 4, 1), (1, 4, 1), (None, 4, None), (3, 0, 3), (4, 1, 4)], key=str)
    assert similarity_classes(docs.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, scale):
    docs = spark.read.parquet(os.path.join(data_dir, scale, "documents.parquet")).select("doc_id", "text")
    assert sorted(map(tuple, similarity_classes(docs).collect())) == brute_force([tuple(r) for r in docs.collect()])
