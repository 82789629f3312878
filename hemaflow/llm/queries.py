"""The corpus jobs over stored tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemaflow.llm.fingerprints import fingerprint_edits
from hemaflow.llm.html_text import extract_main_text
from hemaflow.llm.jaccard import similarity_classes
from hemaflow.llm.neighbours import nearest_neighbours
from hemaflow.llm.packing import pack_documents
from hemaflow.llm.personal_data import replace_personal_data
from hemaflow.llm.pieces import encode_documents, piece_table
from hemaflow.llm.quality import THRESHOLD, QualityModel, score_quality, train_quality
from hemaflow.llm.token_alignment import align_tokens
from hemaflow.llm.url_filter import ALLOWED, BLOCKED, RULES, judge_urls, train_url_model
from hemaflow.llm.warc import read_archive, write_archive
from hemaflow.llm.whitening import whiten
from hemaflow.llm.word_ids import encode_texts
from hemaflow.session import new_work_folder
from hemaflow.sources.tables import table_path

#: The session setting that holds the key of pseudonyms, as text.
KEY_SETTING = "spark.hemaflow.pseudonymKey"


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out() -> F.Column:
    """Documents whose labels are kept for testing: a fifth, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """The quality model learned from the labels that are not held out."""
    return train_quality(docs, stored(spark, folder, "labels").where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its quality score and whether it is good enough to keep."""
    docs = stored(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model(spark, docs, folder)).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the class of documents that share at least four fifths of their five-word shingles."""
    return similarity_classes(stored(spark, folder, "documents"))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key from the session's settings; without one, a fresh key that links values within this run only."""
    return (spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)).encode()


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data."""
    docs = stored(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, pseudonym_key(spark))


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048."""
    return pack_documents(stored(spark, folder, "documents"), tokenizer_file())


def neighbours_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    return nearest_neighbours(stored(spark, folder, "embeddings"), "vec_id % 50 = 0")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return extract_main_text(stored(spark, folder, "pages"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text back unchanged.

    Texts are compared by 64-bit hashes, so that they need not be moved again. A null text counts as empty.
    """
    pieces = piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = F.struct("doc_id", F.xxhash64(text).alias("hash")).alias("doc_id")
    encoded = encode_documents(stored(spark, folder, "documents").select(named, "text"), pieces)
    return encoded.select("doc_id.doc_id", "n_ids", "ids", (F.xxhash64("decoded") == F.col("doc_id.hash")).alias("unchanged"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint next to that of an edited copy and of the next document."""
    return fingerprint_edits(stored(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its address: by rule, else by the model trained on the labelled addresses."""
    weights = train_url_model([*BLOCKED, *ALLOWED], [True] * len(BLOCKED) + [False] * len(ALLOWED))
    return judge_urls(stored(spark, folder, "pages"), RULES, weights)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a web archive says, after writing the archive and reading it back."""
    archive = new_work_folder(spark, "archive")
    return read_archive(write_archive(stored(spark, folder, "pages"), archive), archive)


def word_level_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of word-level tokens, with checksums of its ids and of the text that they decode to."""
    return encode_texts(stored(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the sixteen strongest principal components, in units of their spread."""
    return whiten(stored(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document: its groups and links, and a checksum of the groups."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(stored(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.encode("groups", "UTF-8"), 256))
    return aligned.select(*aligned.columns[:-1], digest.alias("groups_sha256"))
