"""Turn raw documents into a training corpus, one stage after another.

Low-quality and toxic documents go first, then all but one of each group of
near duplicates, then documents that hold benchmark passages. What is left is
mixed to the sources' target weights and written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkforum.llm.decontamination import without_leaks
from sparkforum.llm.mixing import mixed_documents
from sparkforum.llm.near_duplicates import without_near_duplicates
from sparkforum.llm.quality import good_documents
from sparkforum.llm.token_files import document_token_files
from sparkforum.session import scratch_path
from sparkforum.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark").select("item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the sources' targets ask for."""
    return mixed_documents(docs, F.array("source"), (5, 2, 1))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token files, described by what was written."""
    return document_token_files(spark, docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_unleaked),
    ("mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. Each stage's result
    is written to the shared folder and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    path = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
