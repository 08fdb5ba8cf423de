"""Corpus jobs: each applies one operator to a whole table of a folder.

Every job takes the session and a folder holding the tables as
``<name>.parquet`` and returns one row per document or page. Tokenizer files
are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import (
    align,
    bpe,
    decontaminate,
    lexical,
    licenses,
    line_dedup,
    minhash,
    pii,
    quality,
    secret_scan,
    simhash,
    token_counts,
    warc,
)
from lakegate.llm.texts import run_folder, saved
from lakegate.operators.sizing import spread


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(_table(spark, folder, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret of the pseudonyms: PSEUDONYM_KEY, or a fixed one for trials."""
    return os.environ.get("PSEUDONYM_KEY", "trial")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by format-preserving pseudonyms."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return pii.pseudonymize(docs, pseudonym_key())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many earlier documents own, and a digest of what stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document, and how many look live or are shared examples."""
    found = secret_scan.scan_secrets(_documents(spark, folder))
    kinds = F.transform("spans", lambda s: s["kind"])
    others = [F.size(F.array_remove(kinds, kind)) for kind in secret_scan.BASE]
    counts = [(F.size("spans") - left).cast("long").alias(f"n_{kind}") for kind, left in zip(secret_scan.BASE, others, strict=True)]
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
        "n_live",
        "n_example",
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    return bpe.encoding_digests(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that benchmark items contain, and which items they are."""
    found = decontaminate.find_items(_documents(spark, folder), _table(spark, folder, "benchmark"), ["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of each document and whether the quality policy keeps it."""
    return quality.verdicts(quality.stored_ledger(_documents(spark, folder)))


def quality_rule_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule of the quality policy: documents that fail it, and those that no other rule rejects."""
    return quality.ablations(quality.stored_ledger(_documents(spark, folder)), "v1")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back: payload sizes, digests and revisits."""
    pages = _table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    return warc.read_records(warc.archive_pages(pages)).select(
        F.col("page").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the component of near duplicates it is in."""
    return simhash.near_duplicates(_documents(spark, folder))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that notices in each document name."""
    docs = _documents(spark, folder)
    return licenses.scan_licenses(docs, licenses.fit(docs))


def best_documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical.rank_documents(_documents(spark, folder), _table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common its linked tokens are."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = align.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = found.select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")).drop("groups")
    rows = saved(rows, f"{run_folder(spark, 'aligned')}/documents")
    support = align.link_support(rows, align.link_counts(rows), "row")
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.join(support, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by how many three-word shingles they share, and the one kept of each group."""
    return minhash.similar_documents(_documents(spark, folder), shingle=3, percent=85)
