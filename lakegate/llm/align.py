"""Alignment of the tokens of two tokenizers, and how often their tokens end together.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the text is cut into groups: the least stretches that both cover with whole tokens.
``shared_cuts`` finds them by divide and conquer: in each stretch it looks for a
common end near the middle, by bisection in the other tokenizer's ends, and goes
on in both halves; a stretch without a common end inside is a group. Texts of one
batch are laid end to end, so that a step of the search handles all of them.

The last tokens of a group are linked. ``link_counts`` counts the links of each
pair of ids over the whole corpus.

A text that is null or empty, or whose tokens do not spell it, has no tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from lakegate.llm.bpe import SPLIT, byte_letters
from lakegate.operators.sizing import bounded_broadcast

#: Characters of text that are encoded at once.
CHUNK = 1 << 20
LONG_SPACE = re.compile(r"\s{10000}")
#: Id pairs whose counts are joined by broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: A pair of ids is stored as one number: the first id times this, plus the second.
PAIR = 1 << 32


class ByteTokens:
    """A byte-level vocabulary in the tokenizers JSON format; texts get a leading space.

    The ids of merged tokens must ascend in the order of the merges.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        value = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(value[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary are not in the order of its merges")
        self.model = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.strings = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.strings[i] = token

        self.patient = Tokenizer.from_file(path)
        self.patient.encode_special_tokens = True
        self.patient.no_truncation()
        self.patient.no_padding()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; the faster encoder cannot split very long runs of white space."""
        return [
            self.patient.encode(" " + text, add_special_tokens=False).ids
            if LONG_SPACE.search(text)
            else self.model.encode_ordinary(" " + text)
            for text in texts
        ]


class PieceTokens:
    """A SentencePiece vocabulary; it adds the leading space itself."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.strings = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(self.model.vocab_size())
            for piece in [self.model.id_to_piece(i)]
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(4)
def load(path: str) -> ByteTokens | PieceTokens:
    """The tokenizer of a vocabulary file, read once per Python process."""
    return PieceTokens(path) if path.endswith(".model") else ByteTokens(path)


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of the tokens that end together; both lists ascend and share their last end.

    All stretches of one depth are searched at once. A stretch is a range of
    tokens of ``a``; its last token is known to end together with one of ``b``.
    """
    found = [np.array([len(ends_a) - 1], dtype=np.int64)]
    low, high = np.zeros(1, dtype=np.int64), found[0]
    while len(low):
        inside = low < high
        low, high = low[inside], high[inside]
        middle, cut = (low + high) // 2, np.full(len(low), -1, dtype=np.int64)
        open_, away = np.arange(len(low)), 0
        while len(open_):
            for at in {away, -away}:
                tried = middle[open_] + at
                valid = (tried >= low[open_]) & (tried < high[open_])
                ends = ends_a[np.where(valid, tried, 0)]
                hit = valid & (ends_b[np.searchsorted(ends_b, ends)] == ends)
                cut[open_[hit]] = tried[hit]
                open_ = open_[~hit]
            away += 1
            open_ = open_[(middle[open_] + away < high[open_]) | (middle[open_] - away >= low[open_])]
        split = cut >= 0
        low, high, cut = low[split], high[split], cut[split]
        found.append(cut)
        low, high = np.column_stack([low, cut + 1]).ravel(), np.column_stack([cut, high]).ravel()
    in_a = np.sort(np.concatenate(found))
    return in_a, np.searchsorted(ends_b, ends_a[in_a])


class Aligner:
    """Aligns the tokens of two vocabulary files."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.sides = load(path_a), load(path_b)
        self.sizes = [np.array([len(s) for s in side.strings], dtype=np.int64) for side in self.sides]
        # Each id as text with what follows it: the next token of its side, or the end of its side of the group.
        self.shown = [
            [f"{i}{mark}" for i in range(len(side.strings)) for mark in (",", last)]
            for side, last in zip(self.sides, "|;", strict=True)
        ]

    def _tokens(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of every text on both sides; none where a side does not spell the text."""
        given = [t or "" for t in texts]
        ids = [side.encode(given) for side in self.sides]
        for i, text in enumerate(given):
            # Byte-level tokens always spell their text.
            if not text or any(
                b"".join(map(side.strings.__getitem__, own[i])) != b" " + text.encode()
                for side, own in zip(self.sides, ids, strict=True)
                if isinstance(side, PieceTokens)
            ):
                ids[0][i], ids[1][i] = [], []
        return ids[0], ids[1]

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """Per text: tokens on each side, number of groups, the groups as text, and its links as id pairs."""
        ids_a, ids_b = self._tokens(texts)
        counts = np.array([[len(a), len(b)] for a, b in zip(ids_a, ids_b, strict=True)], dtype=np.int64).reshape(-1, 2)
        a, b = (np.fromiter(chain.from_iterable(ids), dtype=np.int64) for ids in (ids_a, ids_b))
        if not len(a):
            yield from ((0, 0, 0, "", []) for _ in texts)
            return
        at_a, at_b = shared_cuts(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        last_a[at_a], last_b[at_b] = 1, 1
        # A token's place among the tokens of both sides, in order of group, side and position.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        before = np.concatenate([[0], at_b + 1])[group_a]
        order = np.argsort(np.concatenate([np.arange(len(a)) + before, np.arange(len(b)) + at_a[group_b] + 1]), kind="stable")
        shown = [*map(self.shown[0].__getitem__, (2 * a + last_a).tolist()), *map(self.shown[1].__getitem__, (2 * b + last_b).tolist())]
        pairs = a[at_a] * PAIR + b[at_b]
        text_ends = np.cumsum(counts, axis=0)
        groups = np.searchsorted(at_a, text_ends[:, 0])
        start = first = 0
        for (n_a, n_b), end, last in zip(counts.tolist(), text_ends.sum(axis=1).tolist(), groups.tolist(), strict=True):
            listed = "".join([shown[i] for i in order[start:end].tolist()])
            yield n_a, n_b, last - first, listed[:-1], pairs[first:last]
            start, first = end, last


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``CHUNK`` characters."""
    start = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= CHUNK:
            yield start, i
            start, size = i, 0
    if start < len(texts):
        yield start, len(texts)


def align_tokens(docs: DataFrame, path_a: str, path_b: str, keep: list[str], text: str = "text") -> DataFrame:
    """Tokens and groups of every text under two vocabularies.

    Beside ``keep``: ``n_a``, ``n_b``, ``n_groups``; ``groups`` as text, like
    ``a1,a2|b1;a3|b2,b3``; ``links``, the distinct id pairs whose tokens end
    together (first id times 2^32 plus second), and ``times``, how often each does.
    """
    source = docs.select(*[docs[c] for c in keep], docs[text].alias("__text"))
    added = [StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups")]
    added += [StructField("groups", StringType()), *[StructField(n, ArrayType(LongType())) for n in ("links", "times")]]
    names = [*keep, *[f.name for f in added]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            for start, end in _chunks(texts):
                rows = []
                for *counts, groups, pairs in aligner.align(texts[start:end]):
                    links, times = np.unique(np.asarray(pairs, dtype=np.int64), return_counts=True)
                    rows.append([*counts, groups, links, times])
                columns = [*zip(*rows, strict=True)]
                made = [pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 3, pa.string(), *[pa.list_(pa.int64())] * 2], strict=True)]
                yield pa.RecordBatch.from_arrays([*(c.slice(start, end - start) for c in batch.columns[: len(keep)]), *made], names=names)

    return source.mapInArrow(run, StructType([*source.schema.fields[: len(keep)], *added]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per linked id pair: ``link``, its ``count`` in the corpus, and whether no pair with its second id has more (``best``)."""
    links = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("l")).select("l.*")
    counts = links.groupBy(F.col("links").alias("link")).agg(F.sum("times").alias("count"))
    second = F.col("link").bitwiseAND(F.lit(PAIR - 1))
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    return counts.join(highest, second == F.col("second")).select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def link_support(aligned: DataFrame, counts: DataFrame, row: str) -> DataFrame:
    """Per value of ``row`` that has links: ``n_links``, ``n_best`` of them, and ``count_sum``, the sum of their counts."""
    links = aligned.select(row, F.explode(F.arrays_zip("links", "times")).alias("l")).select(row, "l.*")
    known = links.join(bounded_broadcast(counts, BROADCAST_ROWS), F.col("links") == F.col("link"))
    return known.groupBy(row).agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
