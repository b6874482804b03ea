"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written and read
again before the next one, so a lost executor costs part of one stage.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pagegraph.llm import decontaminate, line_dedup, near_dedup, packing, quality
from pagegraph.session import write_table_once


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return quality.judge(docs).where("kept").select(docs.columns)


def drop_widespread_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeats of lines that many sites carry; those with nothing else go."""
    return line_dedup.remove_widespread_lines(docs).where("lines_removed = 0 or trim(text) != ''").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of the remaining documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_widespread_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder``'s documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table_once(stage(spark, docs, folder), name)
    return docs
