"""Corpus queries through their entry functions, against plain Python over made-up tables with odd rows."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import random
import re
import zipfile

import pytest

from lakegate.llm import decontaminate, line_dedup, queries, simhash, warc
from lakegate.workspace import Lake

WHITE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    """Made-up documents: shared lines and passages, a very long text, null and empty ones."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["É", "#", "MIT", "x" * 45]
    lines = [" ".join(rng.choices(words, k=rng.randrange(1, 14))) for _ in range(60)]
    texts = ["\n".join(rng.choice([str.upper, str])(rng.choice(lines)) for _ in range(rng.randrange(9))) for _ in range(80)]
    return [*enumerate([None, "", "\n\n", " \t", " ".join(rng.choices(words, k=60_000)), *texts, texts[3], texts[4]])]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    items = [(f"i{i}", " ".join((t or "").split()[2:16])) for i, t in rows[5:40:3]] + [("none", None), (None, "w1 w2"), ("i5", "w3 w4 w5")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def low(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_lines(spark, folder, rows):
    keys = {i: [low(line.strip(WHITE)) for line in (t or "").split("\n")] for i, t in rows}
    owner: dict[str, int] = {}
    for i, own in keys.items():
        for key in own:
            owner.setdefault(key, i)
    expected = {}
    for i, text in rows:
        kept = [line for line, key in zip((text or "").split("\n"), keys[i], strict=True) if len(key) < 10 or owner[key] == i]
        expected[i] = (len(keys[i]), len(keys[i]) - len(kept), sha("\n".join(kept)))
    assert {r[0]: tuple(r)[1:] for r in queries.deduplicated_lines(spark, folder).collect()} == expected


def test_runs_are_merged_on_a_normal_call(spark, folder, monkeypatch):
    made = []
    monkeypatch.setattr(line_dedup, "LineIndex", lambda *a, kind=line_dedup.LineIndex: made.append(kind(*a)) or made[-1])
    queries.deduplicated_lines(spark, folder)
    assert len(made[0].levels) == 2 and len(made[0].levels[1]) == 1


def test_earlier_runs_are_not_shuffled(spark, scratch):
    lake = Lake(root=scratch, database="sorted_runs")
    lake.ensure_database(spark)
    index = line_dedup.LineIndex(spark, lake)
    run = index._write(spark.range(1000).selectExpr("cast(string(id) as binary) h", "id owner"))
    keys = spark.range(500).selectExpr("cast(string(id) as binary) h").groupBy("h").count()
    plan = keys.join(run.hint("merge"), "h", "left")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_leaks(spark, folder, rows):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text or ""))

    windows = {}
    for item, text in [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]:
        own = words(text)
        for i in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)
    expected = {}
    for i, text in rows:
        own, hit, items = words(text), set(), set()
        for at in range(len(own)):
            for size in range(1, 11):
                if at + size <= len(own) and (found := windows.get(tuple(own[at : at + size]))):
                    hit |= {*range(at, at + size)}
                    items |= found - {None}
        expected[i] = (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert {r[0]: tuple(r)[1:] for r in queries.benchmark_leaks(spark, folder).collect()} == expected
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    whole, blocks = (decontaminate.find_items(docs, benchmark, ["doc_id"], block_bytes=n) for n in (1 << 20, 100))
    assert sorted(whole.collect()) == sorted(blocks.collect())


def test_quality(spark, folder, rows):
    expected = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.strip(WHITE)]
        at: dict[tuple, list[int]] = {}
        for k in range(len(words) - 4):
            at.setdefault(tuple(words[k : k + 5]), []).append(k)
        repeated = {k + j for found in at.values() if len(found) > 1 for k in found for j in range(5)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected[i] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
    found = queries.document_quality(spark, folder).collect()
    assert {r[0]: tuple(r)[1:7] for r in found} == expected and not any(r.base_failed and r.kept for r in found)
    effects = {r.rule: r for r in queries.quality_rule_effects(spark, folder).collect()}
    assert effects["few_words"].n_failed == sum(e[0] < 10 for e in expected.values())
    assert effects["few_words"].n_only == sum(r.failed_rules == 1 for r in found)


def test_fingerprints_and_components(spark, folder, rows):
    found = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    prints = {}
    for i, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", low(text or "")) if w]
        shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
        hashes = [simhash.xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    least = {i: i for i in prints}
    for _ in prints:
        least = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: r.component_id for i, r in found.items()} == least


def test_blocks_grow_with_the_points():
    assert [simhash.enough_blocks(n, 4) for n in (0, 10**6, 10**8, 10**11)] == [5, 5, 6, 7]


def test_empty_tables(spark, empty):
    jobs = ["deduplicated_lines", "secret_spans", "benchmark_leaks", "document_quality", "near_duplicate_documents", "archived_pages", "document_licenses"]
    assert [getattr(queries, job)(spark, empty).count() for job in jobs] == [0] * len(jobs)


def test_records_have_what_the_format_requires():
    response, revisit = (gzip.decompress(warc.warc_record("7", "http://a.b/c d", b"<p>", to, "2024-01-01T00:00:00Z")).decode() for to in (None, "3"))
    for name in ("WARC-Record-ID: <urn:page:7>", "WARC-Date: 2024-01-01T00:00:00Z", "WARC-Type: ", "Content-Length: ", "WARC-Target-URI: http://a.b/cd"):
        assert f"\r\n{name}" in response and f"\r\n{name}" in revisit
    assert "\r\nWARC-Profile: http" in revisit and response.endswith("\r\n\r\n<p>\r\n\r\n")


def test_packages_of_other_writers(spark, scratch):
    """A made-up package with two archives, records that are not indexed, and a gzipped index."""
    record = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:{}>\r\nwarc-target-uri: http://a/\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    packed = [gzip.compress(record.format(kind, n, 4, f"page{n}"[-4:]).encode()) for n, kind in enumerate(["warcinfo", "resource", "request", "resource"])]
    places = [("one.warc.gz", len(packed[0]), len(packed[1])), ("two.warc.gz", len(packed[2]), len(packed[3]))]
    index = "!meta 0 {}\n" + "".join(f"a)/ 2024 {json.dumps({'filename': f, 'offset': at, 'length': str(n)})}\n" for f, at, n in places)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("archive/one.warc.gz", packed[0] + packed[1])
        package.writestr("archive/two.warc.gz", packed[2] + packed[3])
        package.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
    with open(f"{scratch}/other.wacz", "wb") as file:
        file.write(out.getvalue())
    found = warc.read_records(spark.createDataFrame([(f"{scratch}/other.wacz",)], "path string")).collect()
    assert {(r.page, r.url, bytes(r.payload)) for r in found} == {("urn:uuid:1", "http://a/", b"age1"), ("urn:uuid:3", "http://a/", b"age3")}
