"""Token counts with a SentencePiece BPE vocabulary.

No piece of such a vocabulary has a space mark after another character, so no
merge crosses the start of a word and words can be counted on their own.
``whole_tokens`` proves once, on the driver, which vocabulary strings encode
alone as a single token; a word among them counts as one without merging. Only
the other words go through the merges.

A null or empty text has no tokens.
"""

from __future__ import annotations

import re
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame

from lakegate.llm.bpe import LONGEST, REMEMBERED, merge
from lakegate.llm.texts import map_texts

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCounter:
    """Counts the tokens of texts under one vocabulary file."""

    def __init__(self, path: str, whole: frozenset[str] = frozenset()) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.vocab_size())
        self.ranks = {
            self.model.id_to_piece(i): -self.model.get_score(i)
            for i in ids
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))
        }
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError("pieces of this vocabulary cross word starts; words cannot be counted alone")
        self.whole = whole
        self._remembered = lru_cache(REMEMBERED)(self.merged)

    def merged(self, word: str) -> int:
        """Tokens of one word by merging; a character outside the vocabulary takes one per byte."""
        parts = merge(list(word), lambda a, b: self.ranks.get(a + b))
        return sum(1 if p in self.ranks else len(p.encode()) for p in parts)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        total = 0
        for word in WORDS.findall(SPACE + text.replace(" ", SPACE)):
            if word in self.whole:
                total += 1
            else:
                total += self._remembered(word) if len(word) <= LONGEST else self.merged(word)
        return total


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that encode alone as one token."""
    counter = PieceCounter(path)
    return frozenset(piece for piece in counter.ranks if counter.merged(piece) == 1)


def count_tokens(docs: DataFrame, path: str, keep: list[str], text: str = "text", limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more tokens than ``limit``."""
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(path))

    def make():
        counter = PieceCounter(path, whole.value)

        def measure(value: str | None) -> tuple:
            value = value or ""
            tokens = counter.count(value)
            return len(value.encode()), tokens, tokens > limit

        return measure

    return map_texts(docs, keep, [text], "n_bytes long, n_tokens long, over_limit boolean", make)
