"""Packing: token ids as the tokenizer gives them, every piece placed once, and few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hemaflow.llm.packing import pack_documents, plan_packing
from hemaflow.llm.tokens import WordTokens, units_of, word_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, capacity):
    """Every document's pieces hold its ids in order, and every sequence is filled from 0 without gaps."""
    tokenizer, expected = Tokenizer.from_file(FILE), []
    for doc, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at : at + capacity]
            expected.append((doc, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences), sum(r.length for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, scale):
    docs = spark.read.parquet(os.path.join(data_dir, scale, "documents.parquet"))
    rows = pack_documents(docs, FILE).collect()
    used, total = check(rows, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 2048)
    assert used <= 1.01 * total / 2048 + 1


def test_odd_rows(spark):
    texts = [(1, None), (1, None), (None, "a b c"), (2, ""), (3, "x " * 50), (3, "y " * 50), (4, " \t\x85 ʼn ﬁ Σας İ ½ don't!")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in texts], "doc_id long, text string, length int")
    check(pack_documents(docs, FILE, capacity=16).collect(), texts, 16)
    assert pack_documents(docs.limit(0), FILE).collect() == []


def test_words_get_the_ids_of_the_tokenizer():
    words = ["Don't", "it's'll", "É", "ª²x", "á", "İx", "<|endoftext|>", "\xa0a", "ß,", "12a", "ŉ", "日本", "\x1cq", "''s"]
    tokenizer, tokens = Tokenizer.from_file(FILE), WordTokens(FILE)
    for word in words:
        assert np.frombuffer(tokens.encode(word), "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def fewest_possible(counts):
    """A lower bound on the sequences needed (Martello and Toth's L2).

    The tokens alone would allow fewer, but no two pieces over half a sequence go together: the random
    histogram below holds 3,224 sequences' worth of tokens and needs at least 3,296.
    """
    capacity, lengths, bound = len(counts) - 1, np.arange(len(counts)), 0
    for least in range(capacity // 2 + 1):
        alone, half = lengths > capacity - least, (lengths > capacity / 2) & (lengths <= capacity - least)
        small = (lengths >= least) & (lengths <= capacity / 2)
        room = int((counts * (capacity - lengths))[half].sum())
        more = -(-(int((counts * lengths)[small].sum()) - room) // capacity)
        bound = max(bound, counts[alone | half].sum() + max(0, more))
    return bound


def test_plans_need_no_more_than_best_fit():
    rnd = np.random.default_rng(1)
    for lengths in (rnd.integers(80, 140, 5000), rnd.integers(1, 257, 300), rnd.integers(40, 90, 2000)):
        left, used = sorted(lengths.tolist(), reverse=True), []
        for length in left:
            fits = [i for i, room in enumerate(used) if room >= length]
            if fits:
                used[min(fits, key=lambda i: used[i])] -= length
            else:
                used.append(256 - length)
        assert sum(t for _, t in plan_packing(np.bincount(lengths, minlength=257))) <= len(used)


def test_plans_hold_every_piece_and_waste_little():
    rnd = np.random.default_rng(5)
    for counts in (rnd.integers(0, 50, 257), np.r_[0, rnd.integers(0, 2, 256)], np.bincount([256 // 3 + 1] * 100, minlength=257)):
        counts[0] = 0
        held = np.zeros_like(counts)
        for config, times in (plan := plan_packing(counts)):
            assert sum(config) <= 256
            for length in config:
                held[length] += times
        assert (held == counts).all()
        if counts.sum() > 200:
            assert sum(t for _, t in plan) <= 1.005 * fewest_possible(counts) + 1


def test_known_words_and_units_are_not_tokenized_again():
    tokens = word_tokens(FILE)
    tokens.encode("sevenfold 12")
    known = set(tokens.units)
    assert word_tokens(FILE) is tokens and {"sevenfold", "1", "2"} <= known
    expected = Tokenizer.from_file(FILE).encode("Sevenfold21 12sevenfold", add_special_tokens=False).ids
    assert np.frombuffer(tokens.encode("Sevenfold21 12sevenfold"), "<u4").tolist() == expected
    assert set(tokens.units) == known


def test_texts_encoded_together_get_the_ids_of_the_tokenizer():
    rnd = random.Random(3)
    # Random characters, made up to meet every rule by which texts are split.
    texts = ["".join(rnd.choices("'''’stmdrevlSTx12²,.! \n\t\xa0½É<|-_Ⱥıªºŉ–日Σ", k=rnd.randrange(14))) for _ in range(5000)]
    texts += ["<|endoftext|>", "<|ENDOFTEXT|>", "", "don't", "we'", "we'll", "'"]
    expected = [e.ids for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordTokens(FILE).encode_all(iter(texts))] == expected


def test_equal_units_of_texts_are_looked_up_once():
    texts = ["The end, it's the end.", "", "THE END"] * 100
    units, firsts = units_of(texts)
    assert [u.decode("utf-16-le") for u in units.dictionary.to_pylist()] == ["the", "end", ",", "it", "'s", "."]
    assert len(units) == 1000 and firsts[:4].tolist() == [0, 8, 8, 10]
    tokens, asked = WordTokens(FILE), []
    tokens.units.function = lambda unit: asked.append(unit) or b"\0\0\0\0"
    assert sum(map(len, tokens.encode_all(iter(texts)))) == 4000
    assert asked == ["the", "end", ",", "it", "'s", "."] and not tokens.words
