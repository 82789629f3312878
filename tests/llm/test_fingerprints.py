"""Fingerprints estimate the Jaccard similarity of five-word shingles."""

import hashlib
import os

from hemaflow.llm.fingerprints import fingerprint_edits
from tests.llm.test_jaccard import shingles


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def check(spark, docs):
    rows = sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
    got = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    assert len(got) == len(rows)
    errors = []
    for i, (doc, text) in enumerate(rows):
        following = rows[(i + 1) % len(rows)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        r = got[doc]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [r.near_edited - jaccard(text, edited), r.near_next - jaccard(text, following)]
    assert max(map(abs, errors)) < 0.25
    assert abs(sum(errors) / len(errors)) < 0.02
    by_text = {}
    for doc, text in rows:
        assert by_text.setdefault(text, got[doc].fingerprint) == got[doc].fingerprint


def test_stored_documents(spark, data_dir):
    check(spark, spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")))


def test_odd_rows(spark):
    texts = ["", None, "a", "a b c d e f", " \n ", "é" * 9, "A b c d e f"]
    check(spark, spark.createDataFrame([(i * i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int"))
    one = spark.createDataFrame([(5, "one two three four five six")], "doc_id long, text string")
    assert fingerprint_edits(one).first().near_next == 1.0
    assert fingerprint_edits(one.limit(0)).collect() == []
    twice = fingerprint_edits(one.union(one).union(spark.createDataFrame([(None, "x")], one.schema))).collect()
    assert sorted(r.n_chars for r in twice) == [1, 27, 27]
