"""Named jobs over a folder of corpus tables: ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm import byte_pairs, decontamination, domain_scoring, main_text, mixing, near_duplicates, personal_data, quality
from wearline.llm import token_counts as counting
from wearline.llm import token_files, vector_neighbours
from wearline.session import table_path

GOOD_SCORE = 0.7
END_ID = 2


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    found = main_text.extract_main_text(_table(spark, tables, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the four basic kinds, and all spans."""
    found = personal_data.find_personal_data(_table(spark, tables, "documents").select("doc_id", "text"), out="spans")
    kinds = ["email", "ip", "card", "phone"]
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    basic = F.filter("spans", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in kinds),
                        F.sha2(personal_data.span_digest(basic), 256).alias("base_sha256"),
                        personal_data.span_digest(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.mix_sources(_table(spark, tables, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document from a model fitted on the labelled ones that aren't held out."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, _table(spark, tables, "labels"))
    return quality.score_quality(docs, model, out="score").select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return counting.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def token_file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids to files and report each document as read back from them."""
    return write_and_read_tokens(_table(spark, tables, "documents"))


def write_and_read_tokens(docs: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and checksum of each document's ids in newly written token files."""
    return token_files.read_documents(token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), END_ID))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    coded = byte_pairs.encode_texts(_table(spark, tables, "documents").select("doc_id", "text"), vocabulary)
    return byte_pairs.decode_ids(coded.select("doc_id", "ids"), vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def domain_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How much every document reads like those labelled good, compared with all documents."""
    good = _table(spark, tables, "labels").where("quality = 1")
    return domain_scoring.score_domain(_table(spark, tables, "documents"), good)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document under 4-word shingles and a Jaccard similarity of 0.85."""
    return near_duplicates.similar_texts(_table(spark, tables, "documents"), n=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every embedding under a cosine similarity of 0.95."""
    return vector_neighbours.link_vectors(_table(spark, tables, "embeddings"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items those are."""
    found = decontamination.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
