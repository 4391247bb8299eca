"""Turn raw documents into a mixed, tokenised training corpus, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm import decontamination, jobs, mixing, near_duplicates, quality
from wearline.session import materialize, table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that the quality model scores as good."""
    model = quality.fit_quality_model(docs, spark.read.parquet(table_path(tables, "labels")))
    score = max(docs.columns, key=len) + "_score"  # longer than every name in use, so it can't clash
    scored = quality.score_quality(docs, model, out=score)
    return scored.where(F.col(score) >= jobs.GOOD_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity of 0.8 or more."""
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of benchmark items; leave out documents that consist mostly of them."""
    return decontamination.remove_passages(docs, spark.read.parquet(table_path(tables, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mixing.apply_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the token files and list each document's place in them."""
    return jobs.write_and_read_tokens(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
