"""Line de-duplication against levelled sorted runs of line hashes.

A line's key is the line without white space at its ends and with A-Z in lower
case. A key of at least ten characters belongs to the first document that holds
it; the line is dropped from all others.

``LineIndex`` keeps the owners as sorted runs, tables bucketed and sorted by hash. A
batch of documents joins the runs on the hash, drops the lines that earlier documents
own, and adds the keys it is first to hold as a new run (a merge anti-join). Only the
batch's keys are shuffled for that; the runs are read as they lie. When a level has
``fan_in`` runs they are merged into one run of the next level, so a batch joins
only a few runs however many batches came before. Written runs never change.

Keys are compared by 128 bits of hash. Batches must come in order of document
id for "first" to mean the smallest id. A null or empty text is one empty line
and stays as it is. Documents without an id own no line and lose none. Rows
that share an id count as one document.
"""

from __future__ import annotations

import math
from functools import reduce

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.texts import map_texts, saved
from lakegate.workspace import Lake

MIN_KEY = 10
#: Runs that make a level full, and bytes of text in a batch.
FAN_IN, BATCH = 4, 1 << 40
WHITE = " \t\n\x0b\x0c\r"


def key_hash(line: str) -> bytes | None:
    """128 bits of hash of a line's key, or None for a key too short to count."""
    key = line.strip(WHITE)
    return xxhash.xxh128_digest(key.encode().lower()) if len(key) >= MIN_KEY else None


def text_keys(text: str | None) -> tuple[list[bytes]]:
    """The distinct key hashes of a text's lines."""
    return (list({h for line in (text or "").split("\n") if (h := key_hash(line))}),)


def without_lines(text: str | None, drop: list[bytes] | None) -> tuple[str | None, int, int]:
    """A text without the lines whose hash is in ``drop``, its line count before, and how many went."""
    lines = (text or "").split("\n")
    if not drop:
        return text, len(lines), 0
    gone = set(drop)
    kept = [line for line in lines if key_hash(line) not in gone]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


class LineIndex:
    """Owners of line keys, held as levelled sorted runs in one lake."""

    def __init__(self, spark: SparkSession, lake: Lake, fan_in: int = FAN_IN) -> None:
        self.spark, self.lake, self.fan_in = spark, lake, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        self.written += 1
        name = f"run_{self.written:05d}"
        dealt = run.repartition(self.buckets, "h").write.bucketBy(self.buckets, "h").sortBy("h")
        dealt.option("path", self.lake.path(name)).saveAsTable(self.lake.table(name))
        return self.spark.table(self.lake.table(name))

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def owners(self) -> DataFrame | None:
        """Every key taken so far with its owner; no key is in two runs."""
        return reduce(DataFrame.unionByName, self.runs()) if self.runs() else None

    def _add(self, run: DataFrame) -> None:
        self.levels[0].append(run)
        for i, level in enumerate(self.levels):
            if len(level) < self.fan_in:
                break
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(self._write(reduce(DataFrame.unionByName, level)))
            self.levels[i] = []

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Take in a batch; returns the keys to drop from it as (doc_id, h)."""
        batch = self.lake.path(f"batch-{self.written:05d}")
        keys = map_texts(docs.where(docs[doc_id].isNotNull()), [doc_id], [text], "hs array<binary>", lambda: text_keys)
        lines = saved(keys.select(F.col(doc_id).alias("doc_id"), F.explode("hs").alias("h")), f"{batch}-lines")
        held = lines.groupBy("h").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        before = [f"before_{i}" for i in range(len(self.runs()))]
        for name, run in zip(before, self.runs(), strict=True):
            held = held.join(run.select("h", F.col("owner").alias(name)), "h", "left")
        known = held.withColumn("first", F.coalesce(*before, "owner"))
        known = saved(known.select("h", "first", "owner", "last"), f"{batch}-keys")
        self._add(self._write(known.where("first = owner").select("h", "owner")))
        shared = known.where("last != first").select("h", "first")
        return saved(lines.join(shared, "h").where("doc_id != first").select("doc_id", "h"), f"{batch}-dropped")


def id_ranges(docs: DataFrame, doc_id: str, batches: int) -> list[Column]:
    """Conditions that cut the documents into up to ``batches`` ranges of ascending id."""
    shares = [i / batches for i in range(1, batches)]
    found = docs.agg(F.percentile_approx(docs[doc_id], shares, 1000)).first()[0] if shares else None
    cuts = sorted(set(found or []))
    key = docs[doc_id]
    if not cuts:
        return [F.lit(True)]
    inner = [(key > a) & (key <= b) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [key <= cuts[0], *inner, key > cuts[-1]]


def drop_repeated_lines(docs: DataFrame, batches: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated lines, plus ``n_lines`` before and ``n_dropped``.

    Takes the documents in ``batches`` ranges of ascending id, as a corpus that
    arrives in parts would come; by default so many that a batch stays below ``BATCH``
    bytes and runs are merged at least once. Other columns stay, but for any that have
    the names of the two counts.
    """
    if batches is None:
        size = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
        batches = max(FAN_IN + 1, math.ceil(size / BATCH))
    index = LineIndex(docs.sparkSession, Lake.fresh(docs.sparkSession, "lines"))
    dropped = [index.add(docs.where(part), doc_id, text) for part in id_ranges(docs, doc_id, batches)]
    by_doc = (
        reduce(DataFrame.unionByName, dropped)
        .groupBy(F.col("doc_id").alias("__of"))
        .agg(F.collect_list("h").alias("__drop"))
    )
    others = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    joined = docs.join(by_doc, docs[doc_id] == by_doc["__of"], "left")
    fields = f"`{text}` string, n_lines long, n_dropped long"
    return map_texts(joined, others, [text, "__drop"], fields, lambda: without_lines)
