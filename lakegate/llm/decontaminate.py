"""Benchmark decontamination with a generalised suffix automaton.

Words are runs of letters and digits, A-Z in lower case. All benchmark items of
a block go into one automaton over words. Each training text streams through it
while the length of the longest match ending at each word is tracked: a match
of ``window`` words or more, or a whole item shorter than that, marks its words.

Items are written in blocks of a bounded size, which the tasks read themselves, so
the automaton a task holds stays small however large the benchmark is. A task takes
up a bounded part of its texts, checks it against every block in turn, and goes on,
so that texts are read once and written nowhere. A null text, and an item without
words, has nothing to match. An item without an id still marks words but is not listed.

Blocks are read with ``pyarrow.fs``, so the shared folder may be a mounted path or an
object store that pyarrow can open on the executors.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakegate.llm.texts import map_texts, run_folder

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Bytes of texts that a task checks at once against one block after another.
HELD = 16 << 20
#: Separators become spaces and A-Z lower case; other bytes stay.
FOLDED = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def text_words(text: str | None) -> list[bytes]:
    """The words of a text, as bytes."""
    return (text or "").encode().translate(FOLDED).split()


class ItemAutomaton:
    """Suffix automaton of several items' words."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = 10) -> None:
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        listed = [(item, words) for item, text in items if (words := text_words(text))]
        for _, words in listed:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, list[tuple[int, str | None]]] = defaultdict(list)
        for item, words in listed:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.step[state][word]
                if i >= window:
                    self.windows[self._window_state(state)].update([item] if item is not None else [])
            if len(words) < window:
                self.short[state].append((len(words), item))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if above := self.short.get(self.link[state]):
                self.short[state] = self.short.get(state, []) + above
        self.short = dict(self.short)

    def _add(self, length: int, link: int, step: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly ``state`` plus ``word``, cut out of a longer one if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._add(self.length[state] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = twin
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.step[last][word])
        return new

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans (start, end) that items share with a text, and those items."""
        step, link, length, short, window = self.step, self.link, self.length, self.short, self.window
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        seen: set[int] = set()
        state = size = 0
        for i, word in enumerate(words, 1):
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                size = length[state]
                following = step[state].get(word)
            if following is None:
                continue
            state, size = following, size + 1
            if size >= window:
                spans.append((i - window, i))
                if state not in seen:
                    seen.add(state)
                    items |= self.windows[self._window_state(state)]
            if state in short:
                for count, item in short[state]:
                    if count <= size:
                        spans.append((i - count, i))
                        items.update([item] if item is not None else [])
        return merged(spans), items


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ascending spans, with those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def write_blocks(benchmark: DataFrame, folder: str, block_bytes: int) -> None:
    """Write the distinct items to ``folder`` in blocks of about ``block_bytes`` of text."""
    text = benchmark["text"]
    items = benchmark.where(text.isNotNull()).select(benchmark["item_id"].cast("string").alias("item"), text.alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(math.ceil(size / block_bytes), 1)
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    dealt.repartition(blocks, "block").write.partitionBy("block").parquet(folder)


def block_folders(folder: str) -> list[str]:
    store, root = fs.FileSystem.from_uri(folder)
    return sorted(f.path for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.startswith("block="))


def read_block(folder: str, block: str) -> list[tuple[str | None, str]]:
    """The items of one block."""
    store, _ = fs.FileSystem.from_uri(folder)
    files = [f.path for f in store.get_file_info(fs.FileSelector(block)) if f.base_name.endswith(".parquet")]
    tables = [pq.ParquetFile(store.open_input_file(f)).read(["item", "text"]) for f in files]
    return [pair for t in tables for pair in zip(*(c.to_pylist() for c in t.columns), strict=True)]


def held_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """The batches in groups of about ``size`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield held
            held = []
    if held:
        yield held


def find_items(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", window: int = 10, block_bytes: int = 1 << 22
) -> DataFrame:
    """Per text: ``n_words``, the word ``spans`` shared with items, and those ``items``."""
    folder = run_folder(docs.sparkSession, "items")
    write_blocks(benchmark, folder, block_bytes)
    source = docs.select(*[docs[c] for c in keep], docs[text].alias("__text"))
    added = StructType.fromDDL("n_words long, spans array<struct<start:int,end:int>>, items array<string>")
    types, names = [to_arrow_type(f.dataType) for f in added], [*keep, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = block_folders(folder)
        automaton = lru_cache(maxsize=1)(lambda block: ItemAutomaton(read_block(folder, block), window))
        for held in held_batches(batches, HELD if len(blocks) > 1 else 0):
            found = [[[0, [], set()] for _ in range(b.num_rows)] for b in held]
            for block in blocks or [None]:
                match = automaton(block).match if block else lambda words: ([], set())
                for batch, rows in zip(held, found, strict=True):
                    for value, row in zip(batch.column(len(keep)), rows, strict=True):
                        words = text_words(value.as_py())
                        spans, items = match(words)
                        row[0], row[1] = len(words), merged([*row[1], *spans])
                        row[2] |= items
            for batch, rows in zip(held, found, strict=True):
                values = [(n, [{"start": a, "end": b} for a, b in spans], sorted(items)) for n, spans, items in rows]
                made = [pa.array([v[i] for v in values], type=kind) for i, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], names=names)

    return source.mapInArrow(run, StructType([*source.schema.fields[: len(keep)], *added.fields]))


def cut_spans(text: str | None, spans: list | None) -> tuple[str | None]:
    """A text without the words of the spans and what stands between them."""
    if not spans:
        return (text,)
    raw = text.encode()
    at = [(m.start(), m.end()) for m in WORD.finditer(raw.translate(FOLDED))]
    kept, last = [], 0
    for span in spans:
        kept.append(raw[last : at[span["start"]][0]])
        last = at[span["end"] - 1][1]
    return (b"".join([*kept, raw[last:]]).decode(),)


def remove_items(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """The documents without benchmark passages.

    A document of which more than ``coverage`` of the words are such passages goes whole.
    """
    columns = docs.columns
    carried = docs.select(F.struct(*[docs[c] for c in columns]).alias("__doc"), docs["text"].alias("__whole"))
    found = find_items(carried, benchmark, ["__doc", "__whole"], "__whole")
    hit = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    left = found.where(hit <= F.lit(coverage) * F.col("n_words"))
    cut = map_texts(left, ["__doc"], ["__whole", "spans"], "__cut string", lambda: cut_spans)
    return cut.select(*[F.col("__cut" if c == "text" else f"__doc.`{c}`").alias(c) for c in columns])
