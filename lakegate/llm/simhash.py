"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has a bit set where over half of a text's shingle hashes have it.
Two fingerprints link when they differ in at most ``radius`` bits; linked
documents form a component named by its smallest id.

Equal fingerprints are merged first, so a group of copies is one point. Points
are dealt to shards by agreeing bit blocks: of ``blocks`` blocks, fingerprints
within ``radius`` bits agree on at least ``blocks - radius``, so each close pair
meets in a shard. In a shard, a vantage-point tree splits the points by distance
from one of them; the triangle inequality leaves only a band on either side of
the boundary to compare across it. A crowded shard is cut into parts that meet
pairwise in separate tasks. Shards emit a spanning set of links, never all pairs.

A text without words has fingerprint zero and links like any other. Rows
without an id take the component of their fingerprint, or null if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.components import components
from lakegate.llm.texts import map_texts, run_folder, saved

SEED = 42
#: Points that a tree compares without splitting them, compared at once across a boundary, and per part of a shard.
LEAF, ACROSS, PART = 32, 256, 1024
#: Shingles hashed at once.
CHUNK = 65536


def fingerprint(text: str | None, size: int = 4) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(len(words) - size + 1, 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, total, CHUNK):
        part = words[start : start + CHUNK + size - 1]
        shingles = zip(*[part[i:] for i in range(size)], strict=False) if len(words) >= size else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def _joined(points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of a few points connected within ``radius``: members and the first of them."""
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= radius
    left = near.sum(axis=1) > 1
    while left.any():
        first = int(left.argmax())
        group = near[first]
        while (wider := near[group].any(axis=0)).sum() > group.sum():
            group = wider
        left &= ~group
        yield np.flatnonzero(group), first


def tree_links(points: np.ndarray, radius: int) -> set[tuple[int, int]]:
    """Links (positions) that connect all points within ``radius`` of each other."""
    links: set[tuple[int, int]] = set()

    def compare(own: np.ndarray) -> None:
        for group, first in _joined(points[own], radius):
            links.update((int(own[i]), int(own[first])) for i in group if i != first)

    todo = [np.arange(len(points))]
    while todo:
        own = todo.pop()
        if len(own) <= LEAF:
            compare(own)
            continue
        far = np.bitwise_count(points[own] ^ points[own[0]]).astype(np.int16)
        edge = np.median(far)
        if edge == far.max():
            edge -= 1
        inside, outside = own[far <= edge], own[far > edge]
        todo += [x for x in (inside, outside) if len(x)]
        inner, outer = own[(far <= edge) & (far > edge - radius)], own[(far > edge) & (far <= edge + radius)]
        for i in range(0, len(inner), ACROSS):
            for j in range(0, len(outer), ACROSS):
                a, b = inner[i : i + ACROSS], outer[j : j + ACROSS]
                near = np.bitwise_count(points[a][:, None] ^ points[b][None, :]) <= radius
                if near.any():
                    compare(np.concatenate([a[near.any(axis=1)], b[near.any(axis=0)]]))
    return links


def _shard_links(radius: int):
    """Arrow function from rows sorted by shard to links between their ids."""

    def linked(ids: np.ndarray, points: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        found = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a > 1:
                found += [(ids[a + i], ids[a + j]) for i, j in tree_links(points[a:b], radius)]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs.max(axis=1)), pa.array(pairs.min(axis=1))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, dtype=np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            starts = np.flatnonzero(np.diff(held[0], prepend=held[0][:1] - 1))
            if len(starts) > 1:
                yield linked(held[1], held[2].view(np.uint64), starts)
                held = [h[starts[-1] :] for h in held]
        if len(held[0]):
            yield linked(held[1], held[2].view(np.uint64), np.array([0, len(held[0])]))

    return run


def block_masks(radius: int, blocks: int) -> list[int]:
    """Signed masks of every choice of blocks that a close pair may agree on."""
    if blocks <= radius:
        raise ValueError("needs more blocks than differing bits")
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    own = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(own, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def enough_blocks(points: int, radius: int) -> int:
    """The fewest blocks that leave at most ``PART`` of so many evenly spread points in a shard."""
    return next(b for b in range(radius + 1, 65) if points >> (64 * (b - radius) // b) <= PART)


def fingerprint_links(points: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Links a > b between the ids of (id, fp) rows within ``radius`` bits."""
    keys = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(block_masks(radius, blocks))]
    dealt = points.select("id", "fp", F.explode(F.array(*keys)).alias("shard"))
    crowded = dealt.groupBy("shard").count().where(F.col("count") > PART)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / PART)
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    meets = (
        dealt.join(crowded, "shard", "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("shard"), "id", "fp")
    )
    return meets.repartition("shard").sortWithinPartitions("shard").mapInArrow(_shard_links(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, blocks: int | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: id, ``fingerprint`` as hex and ``component_id``.

    More ``blocks`` give smaller shards but more copies of each point; by default
    their number follows from that of the distinct fingerprints.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    marked = map_texts(docs, [doc_id], [text], "fp long", lambda: lambda value: (fingerprint(value, shingle),))
    prints = saved(marked, f"{folder}/prints")
    points = saved(prints.groupBy("fp").agg(F.min(doc_id).alias("id")), f"{folder}/points")
    blocks = blocks or enough_blocks(points.count(), radius)
    links = saved(fingerprint_links(points.where("id IS NOT NULL"), radius, blocks).distinct(), f"{folder}/links")
    least = components(links, folder)
    named = points.join(least, points["id"] == least["a"], "left").select(
        F.col("fp").alias("of"), F.coalesce("b", "id").alias("component_id")
    )
    return prints.join(named, prints["fp"] == named["of"]).select(
        doc_id, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_representatives(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each component: the one with its smallest id. Rows without an id stay."""
    found = near_duplicates(docs, shingle, radius)
    others = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
