"""Encoding by joins gives the library's ids, and decoding gives the text back."""

import os
import random
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hemaflow.llm.pieces import Pieces, decode_documents, encode_documents, encode_words, ids_of_words, merge_path, merge_together, piece_table
from hemaflow.llm.queries import encoded_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def check(spark, docs):
    pieces, model = piece_table(spark, FILE), SentencePieceProcessor(model_file=FILE)
    encoded = encode_documents(docs, pieces).cache()
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    assert {r.doc_id: r.ids for r in encoded.collect()} == {d: model.encode(t) for d, t in texts.items()}
    assert {r.doc_id: r.decoded for r in encoded.collect()} == texts
    assert {r.doc_id: r.text for r in decode_documents(encoded, pieces).collect()} == texts


def test_stored_documents(spark, data_dir):
    check(spark, spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")))


def test_odd_rows(spark):
    texts = ["", None, " ", "a  b\n\tc ", "日本 é️x", "</s> <0x0A>", "\x00", "x" * 300, "Don't  stop", "a  b\n\tc "]
    check(spark, spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int"))


def test_texts_without_spaces(spark):
    rnd = random.Random(8)
    texts = ["".join(rnd.choice(letters) for _ in range(20_000)) for letters in ("ab", "日本語の文字列", "qwertzuiopasdfgh")]
    check(spark, spark.createDataFrame(list(enumerate([*texts, "a" * 20_000])), "doc_id long, text string"))


def test_words_go_back_to_their_blocks_in_few_rows(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    pieces = piece_table(spark, FILE)
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where("word != ''").distinct().limit(2000).collect()
    rows = [(block, number, f" {r.word}") for block in (3, 8) for number, r in enumerate(words)]
    sent = encode_words(spark.createDataFrame(rows, "block long, number int, word string"), pieces, Pieces(pieces).first_byte)
    model, found = SentencePieceProcessor(model_file=FILE), sent.toArrow()
    assert found.num_rows <= 2 * 8  # blocks, and tasks at most
    for block in (3, 8):
        ids, offsets = ids_of_words(found.filter(pc.equal(found["block"], block)))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [model.encode(r.word) for r in words]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_stored_text_comes_back(spark, data_dir, scale):
    docs = spark.read.parquet(os.path.join(data_dir, scale, "documents.parquet"))
    assert [r.unchanged for r in encoded_documents(spark, os.path.join(data_dir, scale)).collect()] == [True] * docs.count()


def test_short_words_are_merged_together_as_each_alone():
    rnd = random.Random(4)
    # Random scores, many of them equal, for random parts of words.
    words = [
        {(a, b): (-rnd.randrange(6), 0) for a in range(size) for b in range(a + 1, min(size, a + 5) + 1) if b == a + 1 or rnd.random() < 0.7}
        for size in [1, 2, *(rnd.randrange(1, 13) for _ in range(500))]
    ]
    rows = [(w, *edge, -score) for w, edges in enumerate(words) for edge, (score, _) in edges.items()]
    word, begin, end, score = (np.array(c) for c in zip(*rows, strict=True))
    sizes = np.array([max(b for _, b in edges) for edges in words])
    path, lengths = merge_together(sizes, word, begin, end, score.astype(float))
    expected = [merge_path(int(size), edges) for size, edges in zip(sizes, words, strict=True)]
    assert lengths.tolist() == list(map(len, expected))
    assert [rows[i][:3] for i in path] == [(w, *edge) for w, edges in enumerate(expected) for edge in edges]
