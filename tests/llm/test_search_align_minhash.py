"""Lexical search, token alignment and sketch-based near duplicates against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakegate.llm import align, lexical, minhash, queries

ODD = [None, "", "   \n\t ", "one", "One", "two words", "▁mark", "é" * 300, "a\x00b", "<s> hi </s> <|endoftext|>"]


def made_up_texts(count: int, seed: int = 5) -> list[str | None]:
    """Random texts over a skewed vocabulary with exact and near copies and a shared passage."""
    dice = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["été", "Ünder", "Mixed"]
    passage = " ".join(dice.choices(words, k=40))
    texts: list[str | None] = list(ODD)
    while len(texts) < count:
        text = dice.choices(words, k=dice.randint(3, 90))
        kind = dice.random()
        if kind < 0.15:
            texts.append(" ".join(text) + " " + passage)
        elif kind < 0.5 and len(texts) > len(ODD):
            copied = (dice.choice(texts[len(ODD) :]) or "").split(" ")
            for _ in range(dice.randint(0, 2)):
                copied[dice.randrange(len(copied))] = dice.choice(words)
            texts.append(" ".join(copied))
        else:
            texts.append(", ".join(text))
    return texts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Tables with a clashing extra column and the made-up texts."""
    root = str(tmp_path_factory.mktemp("corpus"))
    dice = random.Random(1)
    texts = made_up_texts(260)
    spark.createDataFrame(
        [(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, score string, id int"
    ).write.parquet(f"{root}/documents.parquet")
    longer = [t for t in texts if t and len(t) > 60]
    items = [(i, " ".join((dice.choice(longer)).split()[:12])) for i in range(25)] + [(90, None), (91, "..."), (92, "unseen")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def rows(spark, folder: str, name: str) -> list[tuple]:
    return [(r[0], r[1]) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def all_scores(texts: list[tuple], items: list[tuple]) -> dict:
    """The ranking by scoring every document for every item."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text: str | None) -> list[str]:
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in word.findall(text or "")]

    counts = {i: Counter(terms(t)) for i, t in texts}
    held = Counter(w for c in counts.values() for w in c)
    n_docs, length = sum(1 for c in counts.values() if c), sum(map(Counter.total, counts.values()))
    found = {}
    for item, text in items:
        scores = []
        for doc, own in counts.items():
            m = 10 + 90 * own.total() * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                * (1_000_000_000 * own[w] // (1000 * own[w] + 8 * m))
                for w in set(terms(text))
                if own[w]
            )
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:10], 1):
            found[item, rank] = doc, -score
    return found


@pytest.mark.parametrize("sizes", [(4096, 1 << 22, 32), (20, 600, 3)])
def test_search_ranks_like_scoring_every_document(spark, folder, monkeypatch, sizes):
    for name, size in zip(("TERMS", "CELLS", "BLOCK"), sizes, strict=True):
        monkeypatch.setattr(lexical, name, size)
    monkeypatch.setattr(lexical, "SENT", 100)
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in queries.best_documents_for_items(spark, folder).collect()}
    assert found == all_scores(rows(spark, folder, "documents"), rows(spark, folder, "benchmark"))


def test_search_skips_blocks_whose_bound_is_too_low():
    import numpy as np

    dice = np.random.default_rng(3)
    gains = (dice.integers(1, 1000, (2000, 12)) * (dice.random((2000, 12)) < 0.3)).astype(np.int32)
    gains[:20] = 1000
    segment = lexical.Segment(gains)
    read = []
    members, segment.members = segment.members, type("Noted", (), {"__getitem__": lambda _, b: read.append(b) or members[b]})()
    docs, scores = segment.best(np.arange(12), np.arange(12, 0, -1), 10)
    assert docs.tolist() == list(range(10)) and set(scores.tolist()) == {78000}
    assert 0 < len(read) < len(members) / 2


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical.rank_documents(docs, items).count() == 0
    assert lexical.rank_documents(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).count() == 0


def token_ends(ids: list[int], size) -> dict[int, int]:
    """Byte offset where each token ends, with its position."""
    ends, total = {}, 0
    for i, token in enumerate(ids):
        total += size(token)
        ends[total] = i
    return ends


def test_alignment_matches_shared_ends(spark, folder):
    tokens = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    tokens.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    letters = {c: b for b, c in enumerate(align.byte_letters())}

    def spelled(piece: int) -> bytes:
        return bytes([int(pieces.id_to_piece(piece)[3:5], 16)]) if pieces.is_byte(piece) else pieces.id_to_piece(piece).replace("▁", " ").encode()

    expected, links = {}, {}
    for doc, text in rows(spark, folder, "documents"):
        a = tokens.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if b"".join(map(spelled, b)) != b" " + (text or "").encode():
            a, b = [], []
        ends_a = token_ends(a, lambda i: len(bytes(letters[c] for c in tokens.id_to_token(i))))
        ends_b = token_ends(b, lambda i: len(spelled(i)))
        shared = sorted(ends_a.keys() & ends_b.keys())
        groups, i, j = [], 0, 0
        for end in shared:
            groups.append(",".join(map(str, a[i : ends_a[end] + 1])) + "|" + ",".join(map(str, b[j : ends_b[end] + 1])))
            i, j = ends_a[end] + 1, ends_b[end] + 1
        links[doc] = [(a[ends_a[e]], b[ends_b[e]]) for e in shared]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected[doc] = [len(a), len(b), len(groups), len(shared), digest]
    counts = Counter(pair for own in links.values() for pair in own)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    found = {r.doc_id: r for r in queries.aligned_tokens(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for doc, own in expected.items():
        r = found[doc]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256] == own
        assert r.n_best == sum(counts[p] == highest[p[1]] for p in links[doc])
        assert r.count_sum == sum(counts[p] for p in links[doc])


def test_shared_cuts_of_sparse_and_dense_ends():
    import numpy as np

    dice = random.Random(2)
    for share in (0.01, 0.3, 0.9):
        ends = [np.array(sorted({*dice.sample(range(1, 5000), int(4000 * share)), 5000})) for _ in range(2)]
        at_a, at_b = align.shared_cuts(*ends)
        assert ends[0][at_a].tolist() == ends[1][at_b].tolist() == np.intersect1d(*ends).tolist()


def test_alignment_of_long_runs():
    """Runs without a word end, which a tokenizer's split pattern may choke on."""
    files = [queries.tokenizer_file(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    for text in ("\n" * 300_000, "x" * 100_000, "a" + " " * 100_000 + "b"):
        (n_a, n_b, n_groups, groups, links), = align.Aligner(*files).align([text])
        assert n_a and n_b and n_groups == len(links) == groups.count("|")


def components_by_all_pairs(texts: list[tuple], size: int, percent: int) -> dict:
    """Set size and component of each document by comparing all pairs."""
    sets = {}
    for doc, text in texts:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    least = {doc: doc for doc in sets}

    def root(doc):
        while least[doc] != doc:
            doc = least[doc]
        return doc

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in ids}


@pytest.mark.parametrize("sizes", [(1024, 1 << 21), (4, 300)])
def test_sketches_find_the_components_of_all_pairs(spark, folder, monkeypatch, sizes):
    monkeypatch.setattr(minhash, "CROWD", sizes[0])
    monkeypatch.setattr(minhash, "PART", sizes[1])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.similar_documents(spark, folder).collect()}
    expected = components_by_all_pairs(rows(spark, folder, "documents"), 3, 85)
    assert found == expected
    assert 20 < sum(not kept for _, _, kept in found.values()) < 200


def test_sketches_of_odd_rows(spark):
    """Rows without an id follow their set; an empty table stays empty."""
    text = "one two three four five six seven"
    rows_ = [(None, text), (7, text), (7, text), (9, text.upper()), (None, "quite another text of some words"), (None, None)]
    found = minhash.similar_documents(spark.createDataFrame(rows_, "doc_id int, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in found) == [
        ("7", 3, "7", True),
        ("7", 3, "7", True),
        ("9", 3, "7", False),
        ("None", 0, "None", True),
        ("None", 2, "None", True),
        ("None", 3, "7", False),
    ]
    assert minhash.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
