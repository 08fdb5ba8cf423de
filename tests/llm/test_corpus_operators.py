"""Corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import io
import os
import random
import uuid
import zipfile

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from lakegate.llm import bpe, decontaminate, licenses, line_dedup, pii, quality, secret_scan, simhash, token_counts, warc
from lakegate.workspace import Lake

# A column named like a result, and null and empty texts, must do no harm.
SCHEMA = "doc_id long, text string, source string, n_lines string"
ODD = [(90, None, None, "x"), (91, "", "a", None), (92, " \n\t ", "a", "x")]


def frame(spark, texts):
    rows = [(i, t, "ab"[i % 2], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *ODD], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts_and_policies(spark):
    repeated = "a b c d e " * 4
    got = by_id(quality.verdicts(quality.stored_ledger(frame(spark, [repeated, " ".join(map(str, range(30))), "x\nx\ny #"]))))
    assert (got[0].n_words, got[0].n_repeat_words, got[0].base_failed) == (20, 20, True)
    assert (got[1].n_repeat_words, got[1].kept) == (0, True)
    assert (got[2].n_dup_lines, got[2].n_symbols, got[2].word_chars) == (1, 1, 4)
    assert got[90].n_words == got[92].n_words == 0 and not got[90].kept
    only = {r["rule"]: r["n_only"] for r in quality.ablations(quality.rule_ledger(frame(spark, []), ["doc_id"]), "v1").collect()}
    assert only["few_words"] == 3


def test_lines_stay_only_in_the_first_document(spark):
    docs = frame(spark, ["Shared line one\nown words 0", " shared LINE one \nshort", "short\nShared line one\nx"])
    got = by_id(line_dedup.drop_repeated_lines(docs, batches=2))
    assert [got[i].text for i in range(3)] == ["Shared line one\nown words 0", "short", "short\nx"]
    assert (got[1].n_lines, got[1].n_dropped, got[90].text, got[91].text) == (2, 1, None, "")


def test_line_runs_are_merged_by_level(spark, scratch):
    lake = Lake(root=scratch, database=f"lines_{uuid.uuid4().hex[:8]}")
    lake.ensure_database(spark)
    index = line_dedup.LineIndex(spark, lake, fan_in=2)
    for i in range(4):
        batch = spark.createDataFrame([(i, f"line number {i}\na line in every batch")], "doc_id long, text string")
        assert index.add(batch).count() == (1 if i else 0)
    assert [len(level) for level in index.levels] == [0, 0, 1]
    assert index.owners().count() == 5


def test_tree_links_join_all_close_points():
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(150)]
    points = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2**64 - 1) for c in centres for _ in range(6)})
    links = simhash.tree_links(simhash.np.array(points, dtype=simhash.np.uint64), 4)

    def groups(pairs):
        root = list(range(len(points)))

        def find(i):
            while root[i] != i:
                i = root[i]
            return i

        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return [find(i) for i in range(len(points))]

    close = [(i, j) for i in range(len(points)) for j in range(i) if (points[i] ^ points[j]).bit_count() <= 4]
    assert groups(links) == groups(close)


def test_near_duplicates(spark):
    words = [str(i) for i in range(400)]
    got = by_id(simhash.near_duplicates(frame(spark, [" ".join(words), " ".join(words), "something else entirely"])))
    assert [got[i].component_id for i in (0, 1, 2, 90, 91, 92)] == [0, 0, 2, 90, 90, 90]
    assert got[90].fingerprint == "0" * 16


def test_benchmark_items_are_found_and_cut(spark):
    item = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([("7", item), ("8", "tiny item"), ("9", None)], "item_id string, text string")
    clean = " ".join(f"w{i}" for i in range(30))
    docs = frame(spark, [f"{clean} {item.upper()}! {clean}", item, "a tiny, item", clean])
    for size in (1 << 20, 5):
        got = by_id(decontaminate.find_items(docs, benchmark, ["doc_id"], block_bytes=size))
        assert [got[i]["items"] for i in (0, 1, 2, 3, 90)] == [["7"], ["7"], ["8"], [], []]
    left = by_id(decontaminate.remove_items(docs, benchmark))
    assert left[0].text == f"{clean} ! {clean}" and 1 not in left and left[3].text == clean and left[90].text is None


def test_secrets_by_owner(spark):
    # Made-up credentials for the test.
    live, shared = "password=hunter2hunter2", "AKIA" + "ABCDEFGH" * 2
    rows = [(i, f"{shared} {live if i == 0 else ''}", f"o{i}", "x") for i in range(3)]
    got = by_id(secret_scan.scan_secrets(spark.createDataFrame([*rows, *ODD], SCHEMA)))
    assert [(got[i].n_live, got[i].n_example) for i in (0, 1, 90)] == [(1, 1), (0, 1), (0, 0)]
    assert [s["kind"] for s in got[0].spans] == ["access", "assign"]


def test_private_keys_in_any_form():
    # Made-up key material for the test.
    lines = ["MIIEvQ+/ab" * 6 + "abcd", "Zz09" * 16, "AbCd=="]
    begin, end = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    plain = "\n".join([begin, *lines, end])
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-256-CBC,0123456789ABCDEF\n\n"
    forms = [
        plain,
        '{"private_key": "' + plain.replace("\n", "\\n") + '\\n"}',
        plain.replace("\n", "\r\n").replace("/", "\\/"),
        plain.replace("PRIVATE", "RSA PRIVATE").replace(lines[0], headers + lines[0]),
        plain.removesuffix(end),
        plain.replace(lines[0], headers + lines[0]).removesuffix(end).replace("\n", "\\n"),
    ]
    found = [[s for s in secret_scan.find_secrets(f"see {form} .")[0] if s["kind"] == "private_key"] for form in forms]
    assert [len(f) for f in found] == [1] * len(forms) and len({f[0]["value_hash"] for f in found}) == 1
    assert found[0][0]["end"] == 4 + len(plain)
    two = secret_scan.find_secrets(f"{begin} is a first line.\n{plain}\n{begin}...{end}")[0]
    assert [s["kind"] for s in two] == ["private_key"]


def test_packages_round_trip(spark):
    rows = [(3, "u", "é" * 50), (1, None, "é" * 50), (2, "u", None), (4, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page"]: r for r in warc.read_records(warc.archive_pages(pages)).collect()}
    assert [got[p].refers_to for p in "1234"] == [None, None, "1", "2"]
    assert bytes(got["1"].payload).decode() == "é" * 50 and got["3"].payload_bytes == 100


def test_zip64_members_are_located():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as packed:
        with packed.open("a", "w", force_zip64=True) as member:
            member.write(b"stored")
    found = warc.read_members(out, len(out.getvalue()))["a"]
    start = warc.data_start(out, found)
    assert out.getvalue()[start : start + found.size] == b"stored"


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data for the test.
    text = "4111 1111 1111 1111, +1 (555) 010-9999, 10.0.0.1, 1990-02-28, a.b@example.com, 1234567890123456, 2020-13-45"
    got = by_id(pii.pseudonymize(frame(spark, [text, text, "plain"]), "k"))
    assert got[0].text == got[1].text and got[0].n_pseudonyms == 5 and got[2].text == "plain"
    card, phone, address, day, mail, *rest = got[0].text.split(", ")
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(card.replace(" ", "")))).first()[0]
    assert len(card) == 19 and phone.startswith("+1 (") and address.count(".") == 3 and len(day) == 10
    assert mail.endswith("@pseudonym.invalid") and rest == ["1234567890123456", "2020-13-45"] and got[90].text is None


def test_cards_beside_other_digits(spark):
    # Made-up card numbers for the test; all have a valid check digit.
    card, other = "4111 1111 1111 1111", "3782-822463-10005"
    beside = ["{}", "{} 12/27", "{} 123", "123 {}", "12 34 {} 56 78", "{} 1990-02-28", "{} 10.0.0.1", "{} 12@example.com"]
    got = by_id(pii.pseudonymize(frame(spark, [*[b.format(card) for b in beside], f"7 {card} {other} 9", "1 " * 3000]), "k"))
    new = got[0].text
    assert new != card and [got[i].text for i in range(5)] == [b.format(new) for b in beside[:5]]
    assert all(got[i].text.startswith(f"{new} ") and got[i].n_pseudonyms == 2 for i in range(5, 8))
    assert got[8].text.startswith(f"7 {new} ") and other not in got[8].text and got[8].text.endswith(" 9") and got[8].n_pseudonyms == 2


def test_phones_and_month_first_dates(spark):
    # Made-up phone numbers for the test.
    local = ["415-555-0123", "+14155550123", "(415) 555-0123", "+1 415.555.0123", "1-415-555-0123"]
    abroad = ["+33 6 12 34 56 78", "+33612345678", "+49 30 1234567", "+44 (0)20 7946 0958", "+351 21 123 4567"]
    beside = ["+33 6 12 34 56 78 5 items", "+49 30 1234567 10.0.0.1", "+49 30 12345 4111 1111 1111 1111"]
    dates = ["12/25/1990", "25/12/1990", "02/30/1990"]
    got = by_id(pii.pseudonymize(frame(spark, [*local, *abroad, *beside, *dates]), "k"))
    new = [got[i].text for i in range(16)]
    digits = ["".join(c for c in t if c.isdigit()) for t in new]
    assert len({d[-10:] for d in digits[:5]}) == 1 and digits[5] == digits[6]
    for old, text in zip([*local, *abroad], new, strict=False):
        assert old != text and [c.isdigit() for c in old] == [c.isdigit() for c in text]
    assert [t.split()[0] for t in new[5:10]] == ["+33", new[6], "+49", "+44", "+351"] and new[8].startswith("+44 (0)")
    assert new[10] == f"{new[5]} 5 items" and new[11].startswith(f"{new[7]} ")
    assert [got[i].n_pseudonyms for i in range(10, 16)] == [1, 2, 2, 1, 1, 0]
    assert int(new[13][:2]) <= 12 < int(new[13][3:5])


def test_feistel_is_a_permutation(spark):
    sides = [F.lit(n).cast("long") for n in (7, 13)]
    rows = spark.range(91).select(pii.feistel(F.col("id"), *sides, "k", "t")).collect()
    assert sorted(r[0] for r in rows) == list(range(91))


def test_licenses(spark):
    model = licenses.train([f"plain words about number {i} and the license of a poet" for i in range(100)])
    got = by_id(licenses.scan_licenses(frame(spark, ["x\nReleased under the MIT License.", "a driving license"]), model))
    assert (got[0].licenses, got[1].licenses, got[90].licenses) == (["mit"], [], [])


@pytest.fixture(scope="module")
def license_model():
    return licenses.train([f"plain words about number {i} and the license of a poet" for i in range(100)])


def families(model, text):
    return [name for pieces in licenses.paragraphs(text) for name, _ in model.notices(pieces)]


def test_licenses_of_other_families_are_unknown(license_model):
    named = ["Offered under the Mozilla Public License 2.0", "Published under the ISC license", "Subject to the Eclipse Public License", "Distributed under the Quux Public License 1.2"]
    assert [families(license_model, t) for t in named] == [["unknown"]] * 4
    assert families(license_model, "SPDX-License-Identifier: MIT") == ["mit"]
    plain = ["a driving license", "Students at MIT like the software.", "The general public may use the library free of charge."]
    assert [families(license_model, t) for t in plain] == [[]] * 3


def test_wrapped_and_new_wordings_of_licenses(license_model):
    header = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    # None of the one-line wordings is among those the model is trained with.
    wanted = {
        header: ["gpl-3.0"],
        "# " + header.replace("\n", "\n# "): ["gpl-3.0"],
        "Distributed under the MIT License.": ["mit"],
        "made available under the\nBSD 3-Clause License": ["bsd"],
        "The text is shared under CC BY\n4.0": ["cc-by-4.0"],
        "The dataset is covered by CC BY-\nNC 4.0": ["cc-by-nc-4.0"],
        "Licensed under the MIT License.\nLicensed under the Apache License, Version 2.0.": ["mit", "apache-2.0"],
        "Licensed under the MIT License.\nReleased under MPL-2.0": ["mit", "unknown"],
    }
    assert {text: families(license_model, text) for text in wanted} == wanted


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    parts = [" ", "  ", "a", "th", "'s", "é", "12", "\n", "\t", "▁", "🙂", "<s>", "<|endoftext|>", "!?", "the"]
    return ["", "a" * 3000, " " * 200, *["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]]


def test_byte_bpe_matches_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = bpe.ByteBpe(path), tokenizers.Tokenizer.from_file(path)
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_piece_counts_match_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = token_counts.PieceCounter(path, token_counts.whole_tokens(path))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [counter.count(t) for t in texts] == [len(library.encode(t)) for t in texts]


def test_spellings_of_a_date_stay_linked(spark):
    """Every spelling of a date gets the same new date, and month-first ones can still be read."""
    from datetime import datetime

    text = "2010-10-28 10/28/2010 28/10/2010 28.10.2010 2010-10-05 05/10/2010 05.10.2010"
    new = pii.pseudonymize(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first().text.split()
    patterns = ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d.%m.%Y", "%Y-%m-%d", "%d/%m/%Y", "%d.%m.%Y"]
    dates = [datetime.strptime(t, p) for t, p in zip(new, patterns, strict=True)]
    assert len(set(dates[:4])) == len(set(dates[4:])) == 1 and dates[0].day > 12 >= dates[4].day


def test_address_with_very_many_labels(spark):
    """A domain of 100,000 labels, made up, neither fails nor stalls."""
    docs = spark.createDataFrame([(1, "a@b" + ".c" * 100_000)], "doc_id long, text string")
    assert pii.pseudonymize(docs, "key").first().text.endswith("@pseudonym.invalid")


def test_good_documents_keep_their_columns(spark):
    """Columns named like the operator's own pass through unchanged."""
    text = "ten plain words that say something about one small matter here today"
    docs = spark.createDataFrame([(1, text, 5, "a"), (2, "short", 6, "b"), (3, None, 7, "c")], "doc_id long, text string, n_words int, __words string")
    assert quality.keep_good(docs).collect() == [docs.first()]
