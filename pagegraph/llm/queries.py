"""The operators over whole tables: each takes (spark, folder) and returns its full result.

``folder`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.llm import decontaminate, language, line_dedup, main_text, near_dedup, packing, quality, repeats, secret_scan, toxicity, vector_codes
from pagegraph.session import write_table_once


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out() -> Column:
    """A fifth of the documents, by a checksum of their ids, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def documents_without_widespread_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the repeats of lines removed that five sites or more carry."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_widespread_lines(docs)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = packing.pack(_table(spark, folder, "documents"), f"{vocabulary}.tiktoken", added=packing.added_tokens(f"{vocabulary}.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document recurs word for word, and a digest of what is left."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    return kept.select("doc_id", "n_bytes", removed, F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the weighed rules keep it."""
    judged = quality.judge(_table(spark, folder, "documents"), columns=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that has not seen the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", _held_out(), "text", "lang")
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model, columns=["doc_id", "held_out"]).select("doc_id", "held_out", "lang_pred", "score", "doubtful")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a model that has not seen the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", _held_out(), "text")
    model = toxicity.fit(docs.where("not held_out"), labels=_table(spark, folder, "labels"))
    return toxicity.score(docs, model, columns=["doc_id", "held_out"]).select("doc_id", "held_out", "score", "predicted", "offending")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, each with the items concerned."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: how many of each known form, and where all of them lie."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    known = secret_scan.span_list(F.filter("secrets", lambda s: s.kind != "entropy"))
    return found.select("doc_id", *map(of_kind, secret_scan.FORMS), F.sha2(known, 256).alias("base_sha256"), secret_scan.span_list(F.col("secrets")).alias("spans"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's four-byte code and error, its label's whole error, and a digest of the codebooks."""
    coded, books = vector_codes.compress(_table(spark, folder, "embeddings"), group_col="label")
    coded = write_table_once(coded, "codes")
    of_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))
