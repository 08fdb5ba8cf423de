"""Byte-pair encoding and decoding with a published vocabulary.

Merges run from a priority queue of (rank, position) over a doubly linked list
of symbols. Merging two symbols makes older queue entries that name them stale;
those are skipped when they surface. One merge costs O(log n), so a run of a
million letters without a space is no problem. Decoding concatenates the
vocabulary's byte strings.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from lakegate.llm.texts import map_texts

#: The byte-level split pattern that the vocabulary was made with.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Distinct words whose encodings a task remembers, and the longest word remembered.
REMEMBERED, LONGEST = 200_000, 64


def merge(symbols: list[str], rank: Callable[[str, str], float | None]) -> list[str]:
    """Merge neighbours in order of rank, then position, until no pair has a rank."""
    size = len(symbols)
    if size < 2:
        return symbols
    part: list[str | None] = list(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    queue = [(r, i, symbols[i], symbols[i + 1]) for i in range(size - 1) if (r := rank(symbols[i], symbols[i + 1])) is not None]
    heapq.heapify(queue)
    while queue:
        _, left, first, second = heapq.heappop(queue)
        right = after[left]
        if part[left] != first or right >= size or part[right] != second:
            continue
        part[left], part[right] = first + second, None
        after[left] = following = after[right]
        if following < size:
            before[following] = left
            if (r := rank(part[left], part[following])) is not None:
                heapq.heappush(queue, (r, left, part[left], part[following]))
        if (previous := before[left]) >= 0 and (r := rank(part[previous], part[left])) is not None:
            heapq.heappush(queue, (r, previous, part[previous], part[left]))
    return [p for p in part if p is not None]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for a byte-level BPE file in the tokenizers JSON format."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.ranks = {tuple(p): i for i, p in enumerate(pairs)}
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = byte_letters()
        value = {letter: b for b, letter in enumerate(self.letters)}
        self.strings = {i: bytes(value[c] for c in s) for s, i in self.vocab.items() if s not in self.special}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.words = regex.compile(SPLIT)
        names = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._remembered = lru_cache(REMEMBERED)(self._encode_word)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        symbols = [self.letters[b] for b in word.encode()]
        return tuple(self.vocab[s] for s in merge(symbols, lambda a, b: self.ranks.get((a, b))))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special strings in it become their special tokens."""
        ids: list[int] = []
        for piece in self.marks.split(text) if self.marks else [text]:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            for found in self.words.finditer(piece):
                word = found[0]
                ids.extend(self._remembered(word) if len(word) <= LONGEST else self._encode_word(word))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def load(path: str) -> ByteBpe:
    """The codec of a vocabulary file, read once per Python process."""
    return ByteBpe(path)


def encode_texts(docs: DataFrame, path: str, keep: list[str], text: str = "text") -> DataFrame:
    """``ids``, the token ids of every text, and ``decoded``, the text made from them again."""

    def make():
        codec = load(path)

        def both(value: str | None) -> tuple:
            ids = codec.encode(value or "")
            return np.array(ids, dtype=np.int32), codec.decode(ids)

        return both

    return map_texts(docs, keep, [text], "ids array<int>, decoded string", make)


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: token count and SHA-256 of its ids and of its decoded text.

    The digests are taken where the ids are made, so no id list leaves its task.
    """

    def make():
        codec = load(path)

        def digest(value: str | None) -> tuple:
            ids = codec.encode(value or "")
            listed = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            return len(ids), listed, hashlib.sha256(codec.decode(ids).encode()).hexdigest()

        return digest

    return map_texts(docs, ["doc_id"], ["text"], "n_tokens long, ids_sha256 string, decoded_sha256 string", make)
