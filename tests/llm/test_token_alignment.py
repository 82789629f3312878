"""Alignment of two tokenizers against a plain loop over every document's tokens."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from hemaflow.llm.token_alignment import Tokenizers, align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ends(pieces):
    at, out = 0, []
    for piece in pieces:
        out.append((at, at := at + len(piece)))
    return out


def brute_force(rows):
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each row, token by token."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    a_bytes = Tokenizers(*FILES).a_bytes
    results, documents = [], Counter()
    for doc, text in rows:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        b_pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, b_pieces, strict=True)]
        whole = f" {text}".encode()
        if not text or b"".join(b_bytes) != whole or b"".join(a_bytes[i] for i in a) != whole:
            results.append((doc, [], [], [], ""))
            continue
        a_spans, b_spans = ends([a_bytes[i] for i in a]), ends(b_bytes)
        links, first = [], 0
        for i, (begin, end) in zip(a, a_spans, strict=True):
            while b_spans[first][1] <= begin:
                first += 1
            k = first
            while k < len(b) and b_spans[k][0] < end:
                links.append((i, b[k]))
                k += 1
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups, i, k = [], 0, 0
        for cut in cuts:
            left, right = [], []
            while i < len(a) and a_spans[i][1] <= cut:
                left.append(str(a[i]))
                i += 1
            while k < len(b) and b_spans[k][1] <= cut:
                right.append(str(b[k]))
                k += 1
            groups.append(",".join(left) + "|" + ",".join(right))
        documents.update(set(links))
        results.append((doc, a, b, links, ";".join(groups)))
    highest = {}
    for (a, _), count in documents.items():
        highest[a] = max(highest.get(a, 0), count)
    return [
        (doc, len(a), len(b), groups.count("|"), len(links), sum(documents[x] == highest[x[0]] for x in links), sum(documents[x] for x in links), groups)
        for doc, a, b, links, groups in results
    ]


def check(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(str, brute_force(rows))) == sorted(str(tuple(r)) for r in align_tokens(docs, *FILES).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_documents(spark, data_dir, scale):
    check(spark.read.parquet(os.path.join(data_dir, scale, "documents.parquet")))


def test_odd_rows(spark):
    texts = ["", None, " ", "  ", "a  b ", "\n\n x\n", "tab\t x\r\n  y", "a▁b", "<|endoftext|> <s></s> <0x0A>", "日本 é️x 🙂", "\xa0\n b\x85 c"]
    texts += ["x" * 20_000, "ab" * 3_000 + " ab", "don't  stop", "don't  stop", "\x1c a", "\x00", "a  b"]
    check(spark.createDataFrame([(i // 2 if i else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int"))
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    check(empty)
    check(empty.limit(0))


def test_byte_level_pieces_are_read_as_the_library_reads_them():
    tokenizers, decoder = Tokenizers(*FILES), ByteLevel()
    for piece, i in list(tokenizers.a.get_vocab(with_added_tokens=False).items())[::50]:
        assert tokenizers.a_bytes[i].decode(errors="replace") == decoder.decode([piece])
