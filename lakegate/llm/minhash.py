"""Near-duplicate documents by bottom-k sketches from one hash function.

A document's set holds the 64-bit hashes of its distinct word shingles. Its
sketch is the ``SKETCH`` smallest of them. Documents are linked when their sets
have a Jaccard similarity of at least ``percent``; linked documents form a
component named by its smallest id.

1. Equal sets are merged first, so a group of exact copies is one point.
2. The ``LISTED`` smallest values of each sketch go into inverted lists. Two sets
   at a threshold of 80 % share none of them about once in 10^11 pairs.
3. Within a list, the sketch of the union estimates the similarity. Pairs more
   than ``MARGIN`` below the threshold are dropped (about one link in 10^8 would
   be); the others join documents into candidate groups.
4. Within a candidate group, full sets decide every link exactly.

Steps 3 and 4 follow links outwards from one document to those not reached yet,
so they return a spanning set of links and never all pairs. A crowded list is cut
by set size, since linked sets differ little in size. Lists and groups that stay
large are cut into parts that meet pairwise in separate tasks.

A text without words has an empty set and links with nothing. Rows that share an
id share a component. Rows without an id take the component of their set, or null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm.components import components
from lakegate.llm.texts import map_texts, run_folder, saved
from lakegate.operators.sizing import bounded_broadcast

SEED = 42
SKETCH, LISTED, MARGIN = 64, 16, 0.35
#: Most documents of a list (half a kilobyte each), and most shingles of a candidate group, that a part holds.
CROWD, PART = 4096, 1 << 21
#: Stands for a missing value in the sketch of a small set.
NONE = np.uint64(2**64 - 1)
#: Candidate documents that are joined to the texts by broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def shingle_set(text: str | None, size: int = 3) -> np.ndarray:
    """Ascending hashes of a text's distinct shingles; fewer words than ``size`` are one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    rows = zip(*[islice(words, i, None) for i in range(size)], strict=False) if len(words) >= size else [words]
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in rows), dtype=np.uint64))


def sketched(text: str | None, size: int) -> tuple:
    """Set size, a digest of the set, the sketch as bytes, and its listed values."""
    own = shingle_set(text, size)
    least = np.full(SKETCH, NONE)
    least[: len(own)] = own[:SKETCH]
    return len(own), xxhash.xxh3_128_digest(own.tobytes()), least.tobytes(), least[: min(len(own), LISTED)].view(np.int64).tolist()


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect everything reachable: ``near(i, rest)`` marks which of ``rest`` link with ``i``."""
    left, todo = np.arange(size), []
    while len(left):
        if not todo:
            todo, left = [left[0]], left[1:]
            continue
        at = todo.pop()
        found = near(at, left)
        if found.any():
            yield from ((at, other) for other in left[found])
            todo.extend(left[found])
            left = left[~found]


def similar_sketches(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which sketches may belong to linked sets, judged by the sketch of the union.

    Both sketches know all their set's values up to the lesser of their largest
    ones; among those, the shared share estimates the similarity.
    """
    values, codes = np.unique(sketches, return_inverse=True)
    codes = codes.reshape(sketches.shape)
    known = np.minimum(sizes, sketches.shape[1])
    last = np.where(sizes > sketches.shape[1], codes[:, -1], len(values))
    cutoff = percent / 100 - MARGIN

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        fits = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        chosen = rest[fits]
        mark = np.zeros(len(values), dtype=bool)
        mark[codes[i, : known[i]]] = True
        shared = mark[codes[chosen]].sum(axis=1)
        bound = np.minimum(last[chosen], last[i])
        own = np.minimum(np.searchsorted(codes[i], bound, "right"), known[i])
        others = np.minimum((codes[chosen] <= bound[:, None]).sum(axis=1), known[chosen])
        fits[fits] = shared >= cutoff * (own + others - shared)
        return fits

    return near


def similar_sets(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which full sets have a Jaccard similarity of at least ``percent``, exactly."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        mark = np.zeros(len(values), dtype=np.int64)
        mark[codes[starts[i] : starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(mark[codes], starts)[rest]
        return 100 * shared >= percent * (sizes[rest] + sizes[i] - shared)

    return near


def _linked_groups(links: Callable[[pa.Table], Iterator[tuple[int, int]]]):
    """Arrow function from rows sorted by ``group`` to the links found within each group, as ids a > b."""

    def found(groups: list[pa.Table]) -> pa.RecordBatch:
        pairs = []
        for group in groups:
            ids = group["id"].to_numpy()
            pairs += [(ids[i], ids[j]) for i, j in links(group)]
        both = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        both = both[both[:, 0] != both[:, 1]]
        return pa.RecordBatch.from_arrays([pa.array(both.max(axis=1)), pa.array(both.min(axis=1))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            keys = rows["group"].to_numpy()
            if not len(keys):
                continue
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            runs = [rows.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
            if held and held[0]["group"][0].as_py() == keys[0]:
                runs[0] = pa.concat_tables([*held, runs[0]]) if len(runs) > 1 else runs[0]
                held = held if len(runs) == 1 else []
            elif held:
                runs, held = [pa.concat_tables(held), *runs], []
            yield found([r for r in runs[:-1] if len(r) > 1])
            held.append(runs[-1])
        if held:
            yield found([pa.concat_tables(held)])

    return run


def _sketch_links(percent: int):
    def links(group: pa.Table) -> Iterator[tuple[int, int]]:
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), dtype=np.uint64).reshape(-1, SKETCH)
        return spanning_links(len(group), similar_sketches(sketches, group["n"].to_numpy(), percent))

    return links


def _set_links(percent: int):
    def links(group: pa.Table) -> Iterator[tuple[int, int]]:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"].to_pylist()]
        return spanning_links(len(group), similar_sets(sets, percent))

    return links


def meetings(rows: DataFrame, parts: Column, *columns: str) -> DataFrame:
    """Deal each group's rows to ``parts`` parts, and return a group for every two parts that meet."""
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts"))
    return (
        rows.withColumn("parts", parts.cast("long"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "id", *columns)
    )


def list_members(points: DataFrame, percent: int, folder: str) -> DataFrame:
    """Rows (group, id) of the inverted lists that hold more than one document."""

    def counted(members: DataFrame) -> DataFrame:
        sizes = members.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
        return members.join(sizes, "group")

    listed = saved(counted(points.select("id", "n", F.explode("listed").alias("group"))), f"{folder}/lists")
    # Sets that link differ by less than one step in this scale, so they meet under one of two neighbouring steps.
    step = F.floor(F.log("n") / F.lit(math.log(100 / percent)))
    crowded = listed.where(F.col("size") > CROWD).select(
        "id", "n", F.explode(F.array(F.xxhash64("group", step), F.xxhash64("group", step + 1))).alias("group")
    )
    cut = counted(crowded)
    return listed.where(F.col("size") <= CROWD).select("group", "id").unionByName(
        meetings(cut, F.ceil(F.col("size") / CROWD))
    )


def _arranged(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group")


def similar_documents(
    docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: id, ``n_shingles`` (set size), ``component_id``, and ``kept`` for the one that stands for it.

    Ids are integers.
    """
    folder = run_folder(docs.sparkSession, "minhash")
    fields = "n_shingles long, set_key binary, sketch binary, listed array<long>"
    marked = map_texts(docs, [doc_id], [text], fields, lambda: lambda value: sketched(value, shingle))
    marked = saved(marked.withColumnRenamed(doc_id, "__id"), f"{folder}/sketches")
    points = marked.where("n_shingles > 0 AND __id IS NOT NULL").groupBy("set_key").agg(
        F.min("__id").cast("long").alias("id"),
        F.first("n_shingles").alias("n"),
        F.first("sketch").alias("sketch"),
        F.first("listed").alias("listed"),
    )
    points = saved(points, f"{folder}/points")
    lists = list_members(points, percent, folder).join(points.select("id", "n", "sketch"), "id")
    loose = _arranged(lists).mapInArrow(_linked_groups(_sketch_links(percent)), "a long, b long").distinct()
    near = components(saved(loose, f"{folder}/candidates"), f"{folder}/groups")

    members = near.select(F.col("a").alias("id"), F.col("b").alias("group")).unionByName(
        near.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct()
    )
    members = members.join(points.groupBy("id").agg(F.sum("n").alias("n")), "id")
    sizes = members.groupBy("group").agg(F.sum("n").alias("size"))
    members = saved(members.join(sizes, "group"), f"{folder}/members")
    chosen = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text")).join(
        bounded_broadcast(members.select("id", "group", "size"), BROADCAST_ROWS), "id"
    )
    sets = map_texts(
        chosen, ["id", "group", "size"], ["text"], "shingles binary", lambda: lambda value: (shingle_set(value, shingle).tobytes(),)
    ).where(F.length("shingles") > 0)
    met = _arranged(meetings(sets, F.ceil(F.col("size") / PART), "shingles"))
    exact = met.mapInArrow(_linked_groups(_set_links(percent)), "a long, b long").distinct()
    least = components(saved(exact, f"{folder}/links"), f"{folder}/components")

    named = points.join(least, points["id"] == least["a"], "left").select(
        F.col("set_key").alias("of"), F.coalesce("b", "id").alias("__component")
    )
    component = F.coalesce("__component", F.when(F.col("n_shingles") == 0, F.col("__id"))).cast(docs.schema[doc_id].dataType)
    return (
        marked.join(named, marked["set_key"] == named["of"], "left")
        .select(F.col("__id").alias(doc_id), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("component_id")))
    )
