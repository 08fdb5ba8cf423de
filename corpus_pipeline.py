"""Corpus pipeline: from raw documents to tokens, one Parquet table per stage.

Each stage takes what the one before kept. Documents that fail the quality
policy go, lines that an earlier document owns go, one document of each group
of near duplicates stays, benchmark passages are cut out, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.llm import bpe, decontaminate, line_dedup, quality, simhash
from lakegate.llm.queries import tokenizer_file
from lakegate.llm.texts import run_folder, saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality policy."""
    return quality.keep_good(docs)


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier ones hold."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_representatives(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.remove_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), ["doc_id"])


STAGES = [
    ("quality", good_documents),
    ("lines", first_lines),
    ("near_duplicates", distinct_documents),
    ("benchmark", clean_documents),
    ("encode", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"{out}/{name}")
    return docs
