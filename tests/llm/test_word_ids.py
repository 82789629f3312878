"""Word-level ids through the word table: as the tokenizer gives them, and decoded as it decodes them."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from hemaflow.llm import word_ids
from hemaflow.llm.word_ids import decode_ids, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, id_column="doc_id"):
    tokenizer, expected = Tokenizer.from_file(FILE), []
    for r in docs.select(id_column, "text").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r[0], ids, tokenizer.decode(ids, skip_special_tokens=False)))
    encoded = encode_texts(docs, FILE, id_column)
    found = encoded.collect()
    assert sorted(map(str, decode_ids(encoded.drop("decoded"), FILE).collect())) == sorted(map(str, found))
    assert sorted(map(str, expected)) == sorted(str((r[0], np.frombuffer(r.ids, "<u4").tolist(), r.decoded)) for r in found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, data_dir, scale):
    check(spark.read.parquet(os.path.join(data_dir, scale, "documents.parquet")))


def test_odd_rows(spark):
    texts = ["", None, " ", "a b", "<|endoftext|>x <|startoftext|>", "日本 é️x é", "ΣΑΣ Σ", "İx ŉ ª²x", "Don't it's'll", "\x1cq a\x85b\xa0c"]
    texts += ["x" * 20_000, "日" * 5_000, "a b", "A\tB\r\nC", "\x00"]
    rows = [(i // 2 if i else None, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    check(docs)
    check(docs.selectExpr("cast(doc_id as string) as name", "text", "1 as decoded"), "name")


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(1, ""), (2, None), (2, None)], "doc_id long, text string")
    check(docs)
    assert encode_texts(docs.limit(0), FILE).collect() == []


def test_blocks_end_when_they_are_full(monkeypatch):
    monkeypatch.setattr(word_ids, "BLOCK_WORDS", 5)
    block = word_ids.Block(0)
    sizes, places = block.places(["one two three " * 10, "three four"])
    assert sizes.tolist() == [30, 2] and places[-2:].tolist() == [2, 3] and not block.full
    assert word_ids.unpacked(word_ids.packed(places)).tolist() == places.tolist()
    block.places(["five"])
    assert block.full


def test_null_ids_decode_to_an_empty_text(spark):
    rows = spark.createDataFrame([(None,), (bytearray(),), (bytearray(np.array([Tokenizer.from_file(FILE).token_to_id("a</w>"), 60_000], "<u4").tobytes()),)], "ids binary")
    assert [r.decoded for r in decode_ids(rows, FILE).collect()] == ["", "", "a</w>"]
