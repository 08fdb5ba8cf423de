"""Jobs whose output has no SQL statement, checked against plain-Python versions of the rules."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lakegate.plans import intake, notices, reporting, routing, streams, validation
from tests import bruteforce as bf


def test_triage_inventory_matches_plain_python(spark, sf001):
    flow = bf.file_flow(sf001)
    got = {r["object_key"]: r for r in intake.triage_inventory(spark, sf001).collect()}
    expected = {k: s for k, s in flow.items() if s["triage"] is not None}
    assert set(got) == set(expected)
    for k, r in got.items():
        assert r["status"] == expected[k]["triage"]
        assert r["held"] == ("PlaceHolder" in k)
        assert bf.mask_uuid(r["destination_key"]) == expected[k]["triage_dest"]


def test_unknown_source_destinations_carry_a_random_uuid(spark, sf001):
    rows = intake.triage_inventory(spark, sf001).where("reason = 'unknown_source'").collect()
    assert rows
    for r in rows:
        assert re.search(r"/Rejected//20240301_000000_[0-9a-f-]{36}_", r["destination_key"])


def test_file_status_ledger_matches_plain_python(spark, sf001):
    flow = bf.file_flow(sf001)
    got = {r["object_key"]: (bf.mask_uuid(r["current_key"]), r["status"], r["moves"]) for r in intake.file_status_ledger(spark, sf001).collect()}
    assert got == {k: (bf.mask_uuid(s["key"]), s["status"], s["moves"]) for k, s in flow.items()}


def test_intake_end_to_end_matches_plain_python(spark, sf001):
    flow = bf.file_flow(sf001)
    rule_rows = bf.rules(sf001)
    lines = bf.rows(sf001, "txn_lines")
    current = {k: s["key"] for k, s in flow.items()}
    good, rejected, total_dec, total_f = 0, 0, Decimal(0), 0.0
    import struct

    for r in lines:
        key = current.get(r["object_key"])
        if key is None or not key.startswith(bf.PENDING_TALLYO) or bf.is_blank(r["line"]):
            continue
        if bf.failed_rules(r["line"], rule_rows):
            rejected += 1
            continue
        good += 1
        import json

        t = json.loads(r["line"])["total"]
        total_dec += bf.cents(t)
        total_f += struct.unpack("f", struct.pack("f", float(bf.amount(t))))[0]
    row = intake.intake_end_to_end(spark, sf001).first()
    triaged = [s for s in flow.values() if s["triage"]]
    assert row["files_triaged"] == len(triaged)
    assert row["files_accepted"] == sum(s["triage"] == "PendingSelection" for s in triaged)
    assert row["files_promoted"] == sum(s["promoted"] for s in flow.values())
    assert (row["good_rows"], row["rejected_rows"]) == (good, rejected)
    assert row["sum_total_dec"] == total_dec
    assert math.isclose(row["sum_total_amt"], total_f, rel_tol=1e-4)


def test_stream_triage_equals_batch_triage(spark, sf001):
    batch = {(r["bucket"], r["object_key"], r["event_time"]): r for r in notices.triage_arrivals(spark, sf001).collect()}
    stream = {(r["bucket"], r["object_key"], r["event_time"]): r for r in streams.stream_triage(spark, sf001).collect()}
    assert set(batch) == set(stream)
    stamp = re.compile(r"/\d{8}_\d{6}_")
    for k, b in batch.items():
        s = stream[k]
        for c in ("source_id", "file_name", "status", "reason", "held", "object_uri"):
            assert b[c] == s[c]
        left, right = bf.mask_uuid(b["destination_key"]), bf.mask_uuid(s["destination_key"])
        assert stamp.sub("/<stamp>_", left) == stamp.sub("/<stamp>_", right)


def test_route_by_user_predicate_matches_plain_python(spark, sf001):
    checks = routing.expense_checks()
    rule_rows = bf.rules(sf001)
    expected = Counter()
    import json

    for r in bf.rows(sf001, "txn_lines"):
        if not r["object_key"].startswith(bf.PENDING_TALLYO) or bf.is_blank(r["line"]):
            continue
        if bf.failed_rules(r["line"], rule_rows) == ["_malformed"]:
            continue
        rec = json.loads(r["line"])
        row = {}
        for f in routing.USER_COLUMNS:
            x = rec.get(f)
            if f == "taxrecoverable":
                row[f] = float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
            else:
                row[f] = x if isinstance(x, str) else (None if x is None or isinstance(x, (dict, list)) else str(x))
        oid = rec.get("_id", {}).get("oid") if isinstance(rec.get("_id"), dict) else None
        oid = oid if isinstance(oid, str) else None
        for name, fn in checks.items():
            if fn(row):
                expected[(r["object_key"], oid, name)] += 1
    got = Counter(tuple(r) for r in routing.route_by_user_predicate(spark, sf001).collect())
    assert got == expected


def test_preview_rows_are_good_records(spark, sf001):
    good = Counter()
    for rec in bf.good_records(sf001):
        good[tuple(rec.get(r["field"]) for r in bf.rules(sf001))] += 1
    preview = reporting.preview_valid(spark, sf001).collect()
    assert len(preview) == min(10, sum(good.values()))
    for row, n in Counter(tuple(r) for r in preview).items():
        assert n <= good[tuple(float(x) if isinstance(x, int) and not isinstance(x, bool) else x for x in row)]


def test_approx_top_sellers_within_tolerance(spark, sf001):
    counts = Counter()
    for rec in bf.good_records(sf001):
        s = rec["seller"].strip()
        if s:
            counts[s] += 1
    n = sum(counts.values())
    got = {r["seller"]: r["good_rows"] for r in reporting.approx_top_sellers(spark, sf001).collect()}
    assert len(got) == min(10, len(counts))
    for s, c in got.items():
        assert abs(c - counts[s]) <= 0.001 * n
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    for s, c in counts.items():
        if c > tenth + 0.002 * n:
            assert s in got


def test_approx_distinct_cards_within_tolerance(spark, sf001):
    cards, rows_by_day = defaultdict(set), Counter()
    for rec in bf.good_records(sf001):
        day = _txn_dt(rec["time"])
        cards[day].add(rec["cardprivatepan"])
        rows_by_day[day] += 1
    got = {r["txn_dt"]: r for r in reporting.approx_distinct_cards_by_day(spark, sf001).collect()}
    assert set(got) == set(rows_by_day)
    for d, r in got.items():
        assert r["good_rows"] == rows_by_day[d]
        assert abs(r["cards"] - len(cards[d])) <= 0.05 * len(cards[d])


def _txn_dt(t: str) -> str | None:
    import datetime as dt

    try:
        return dt.datetime.strptime(t[:19], "%Y-%m-%dT%H:%M:%S").strftime("%Y%m%d")
    except ValueError:
        return None


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_amount_quantiles_within_rank_tolerance(spark, sf001):
    by_cur = defaultdict(list)
    for rec in bf.good_records(sf001):
        by_cur[rec["currency"]].append(float(bf.amount(rec["total"])))
    got = {r["currency"]: r for r in reporting.approx_amount_quantiles_by_currency(spark, sf001).collect()}
    assert set(got) == set(by_cur)
    for c, r in got.items():
        assert r["n"] == len(by_cur[c])
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
            assert _rank_ok(by_cur[c], q, r[col]), (c, col)


def test_arrival_latency_quantiles_within_rank_tolerance(spark, sf001):
    arrivals = notices.parse_arrivals(spark, sf001).collect()
    first = {}
    for r in bf.rows(sf001, "arrival_notices"):
        t = bf.naive(r["received_at"])
        first[r["notice_id"]] = min(first.get(r["notice_id"], t), t)
    delays = defaultdict(list)
    for a in arrivals:
        delays[a["event_time"].date()].append((first[a["notice_id"]] - a["event_time"]).total_seconds())
    got = {r["day"]: r for r in notices.arrival_latency_quantiles(spark, sf001).collect()}
    assert set(got) == set(delays)
    for d, r in got.items():
        assert r["records"] == len(delays[d])
        assert r["max_delay"] == pytest.approx(max(delays[d]))
        assert _rank_ok(delays[d], 0.5, r["p50"]) and _rank_ok(delays[d], 0.95, r["p95"])


def test_archive_round_trip(spark, sf001):
    from lakegate.sinks.files import read_raw_archive
    from lakegate.workspace import shared_root

    counts = {(r["source_id"], r["dlv_dt"], r["object_key"]): r["line_count"] for r in intake.archive_raw_deliveries(spark, sf001).collect()}
    assert counts and all(v > 0 for v in counts.values())
    # The newest archive under the shared root holds exactly these lines.
    import glob
    import os

    roots = sorted(glob.glob(os.path.join(shared_root(spark).replace("file:", ""), "lakegate", "archive-*")), key=os.path.getmtime)
    back = read_raw_archive(spark, os.path.join(roots[-1], "Bronze", "RawData"))
    per_day = Counter()
    for k, n in counts.items():
        per_day[k[:2]] += n
    got = Counter({(r["source_id"], r["dlv_dt"]): r["count"] for r in back.groupBy("source_id", "dlv_dt").count().collect()})
    assert got == per_day
    assert dict(back.dtypes)["dlv_dt"] == "string"


def test_evolve_adds_extra_fields_with_values(spark, sf001):
    cols = {r["column_name"] for r in validation.evolve_valid_table(spark, sf001).collect()}
    assert {"note", "receipt"} <= cols and "_id" not in cols
