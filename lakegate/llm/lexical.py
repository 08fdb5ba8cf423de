"""Ranked lexical search: the best documents for every item of a query table.

Terms are runs of letters and digits, A-Z in lower case. A term counts for a
document by how often it occurs there, damped by the document's length, and more
the fewer documents hold it; all scores are whole numbers.

``term_vectors`` stores how often each document holds the terms that items ask
for. The search takes those vectors in segments. In a segment, each term's posting
list is clustered by similarity: every posting joins the most similar of a few
documents of the list. A cluster is a block, stored with its coordinatewise
maximum: for every term, the most that any document of the block gains from it.

An item's terms are taken rarest first. A document is looked for in the list of the
first of them that it holds, so a block's maxima of that term and the later ones
bound what it can score there. A block is skipped only when this bound is below the item's
``k``-th best score so far. Segments return ``k`` documents an item, so the last
ranking is small.

Items travel to the tasks in blocks of a bounded number of terms. An item or
document without terms matches nothing. Equal items count once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakegate.llm.decontaminate import text_words
from lakegate.llm.texts import map_texts, run_folder, saved

#: Item terms sent to the tasks at once, and terms whose documents are stored without sorting out others.
SENT, VOCABULARY = 2_000_000, 500_000
#: Different terms of the items searched together, cells of a segment's table, postings a block aims at.
TERMS, CELLS, BLOCK = 4096, 1 << 22, 32


def term_counts(text: str | None, known: frozenset[str] | None = None) -> tuple[int, list[str], list[int]]:
    """Number of terms of a text with repeats, its different terms (those ``known``), and how often each occurs."""
    words = text_words(text)
    counts = Counter(words)
    chosen = [(w.decode(), n) for w, n in counts.items() if known is None or w in known]
    return len(words), [w for w, _ in chosen], [n for _, n in chosen]


def item_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Per different item: a number, its id and its different terms."""
    chosen = items.select(items[item_id].alias("id"), items[text].alias("text")).distinct()
    terms = map_texts(chosen, ["id"], ["text"], "terms array<string>", lambda: lambda value: (term_counts(value)[1],))
    return terms.select(F.monotonically_increasing_id().alias("item"), "id", "terms")


def term_vectors(docs: DataFrame, items: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document: id, length ``n`` in terms, and ``terms`` with their ``counts``.

    Terms that no item asks for are left out, unless items have too many terms
    to send to every task.
    """
    spark = docs.sparkSession
    asked = items.select(F.explode("terms").alias("term")).distinct()
    few = asked.limit(VOCABULARY + 1).count() <= VOCABULARY
    known = spark.sparkContext.broadcast(frozenset(r.term.encode() for r in asked.toLocalIterator()) if few else None)
    fields = "n long, terms array<string>, counts array<long>"
    source = docs.select(docs[doc_id].alias("doc"), docs[text].alias("text"))
    return map_texts(source, ["doc"], ["text"], fields, lambda: lambda value: term_counts(value, known.value))


def weighted_items(items: DataFrame, vectors: DataFrame, documents: int) -> DataFrame:
    """Per item: its terms that documents hold, with their weights."""
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    return (
        items.select("item", F.explode("terms").alias("term"))
        .join(held, "term")
        .select("item", F.struct(weight.alias("weight"), "term").alias("term"))
        .where("term.weight > 0")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("term"), asc=False).alias("terms"))
    )


def _gathered(rows: Iterator[Row], most: int, distinct: bool) -> Iterator[list[Row]]:
    """Items in lists of at most about ``most`` terms, or different terms."""
    held, terms, size = [], set(), 0
    for row in rows:
        held.append(row)
        size += len(row.terms)
        if distinct:
            terms.update(t.term for t in row.terms)
        if (len(terms) if distinct else size) >= most:
            yield held
            held, terms, size = [], set(), 0
    if held:
        yield held


class Segment:
    """Posting lists of some documents, blocked by similarity, for the terms of some items.

    ``gains[d, t]`` is what document ``d`` gains from term ``t`` before its weight.
    """

    def __init__(self, gains: np.ndarray) -> None:
        self.gains = gains
        unit = gains.astype(np.float32)
        unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1)
        self.likeness = unit @ unit[::BLOCK].T
        self.members: list[np.ndarray] = []
        self.blocks: list[range] = []
        maxima = []
        for term in range(gains.shape[1]):
            first = len(self.members)
            for block in self._clusters(term):
                self.members.append(block)
                maxima.append(gains[block].max(axis=0))
            self.blocks.append(range(first, len(self.members)))
        self.maxima = np.array(maxima, dtype=gains.dtype).reshape(-1, gains.shape[1])

    def _clusters(self, term: int) -> list[np.ndarray]:
        """The term's postings, grouped by the most similar of some documents that hold it."""
        postings = np.flatnonzero(self.gains[:, term])
        centres = np.flatnonzero(self.gains[::BLOCK, term])
        if len(postings) <= BLOCK or len(centres) < 2:
            return [postings] if len(postings) else []
        nearest = self.likeness[np.ix_(postings, centres)].argmax(axis=1)
        return [postings[nearest == c] for c in np.unique(nearest)]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0 for terms given rarest first; equal scores in order."""
        blocks = np.array([b for t in terms for b in self.blocks[t]], dtype=np.int64)
        rank = np.repeat(np.arange(len(terms)), [len(self.blocks[t]) for t in terms])
        later = np.arange(len(terms)) >= rank[:, None]
        bounds = (self.maxima[np.ix_(blocks, terms)] * later) @ weights
        order = np.argsort(-bounds, kind="stable")
        docs, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        step = k
        while len(order):
            if len(docs) == k:
                order = order[bounds[order] >= scores[-1]]
            now, order = order[:step], order[step:]
            step *= 2
            if len(now):
                found = np.setdiff1d(np.concatenate([self.members[b] for b in blocks[now]]), docs)
                docs = np.concatenate([docs, found])
                scores = np.concatenate([scores, self.gains[np.ix_(found, terms)] @ weights])
                top = np.lexsort((docs, -scores))[:k]
                docs, scores = docs[top], scores[top]
        return docs, scores


def _search(sent, documents: int, length: int, k: int):
    """Arrow function from term vectors, ordered by id, to (item, score, doc) rows."""

    def segments(groups: list[dict], rows: list[tuple], ids: pa.Array) -> Iterator[pa.RecordBatch]:
        items, scores, places = [], [], []
        for group in groups:
            gains = np.zeros((len(rows), len(group["terms"])), dtype=np.int32)
            for at, (n, terms, counts) in enumerate(rows):
                damped = 8 * (10 + 90 * n * documents // length)
                for term, count in zip(terms, counts, strict=True):
                    if (column := group["terms"].get(term)) is not None:
                        gains[at, column] = 1_000_000_000 * count // (1000 * count + damped)
            segment = Segment(gains)
            for item, terms, weights in group["items"]:
                docs, own = segment.best(terms, weights, k)
                items += [item] * len(docs)
                scores += own.tolist()
                places += docs.tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.int64()), pa.array(scores, pa.int64()), ids.take(pa.array(places, pa.int64()))],
            names=["item", "score", "doc"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = []
        for rows in _gathered(iter(sent.value), TERMS, distinct=True):
            known = {t: i for i, t in enumerate(dict.fromkeys(t.term for r in rows for t in r.terms))}
            listed = [
                (r.item, np.array([known[t.term] for t in r.terms]), np.array([t.weight for t in r.terms])) for r in rows
            ]
            groups.append({"terms": known, "items": listed})
        most = max(BLOCK, CELLS // max((len(g["terms"]) for g in groups), default=1))
        for batch in batches:
            for start in range(0, len(batch), most):
                part = batch.slice(start, most)
                yield from segments(groups, [*zip(*(c.to_pylist() for c in part.columns[1:]), strict=True)], part.column(0))

    return run


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per item and ``rank`` up to ``k``: the document's id and score; equal scores by ascending id."""
    spark = docs.sparkSession
    folder = run_folder(spark, "search")
    asked = saved(item_terms(items, item_id, item_text), f"{folder}/items")
    vectors = saved(term_vectors(docs, asked, doc_id, text), f"{folder}/vectors")
    documents, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weighted = saved(weighted_items(asked, vectors, documents), f"{folder}/weights")
    found_type = StructType([StructField("item", LongType()), StructField("score", LongType()), vectors.schema["doc"]])
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ordered = vectors.where(F.size("terms") > 0).sortWithinPartitions("doc")
    ranked = [spark.createDataFrame([], found_type).withColumn("rank", F.lit(0))]
    for i, block in enumerate(_gathered(weighted.toLocalIterator(), SENT, distinct=False)):
        sent = spark.sparkContext.broadcast(block)
        found = ordered.mapInArrow(_search(sent, documents, length, k), found_type)
        ranked.append(saved(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), f"{folder}/ranks-{i}"))
        sent.destroy()
    return reduce(DataFrame.unionByName, ranked).join(asked.select("item", "id"), "item").select(
        F.col("id").alias(item_id), "rank", F.col("doc").alias(doc_id), "score"
    )
