"""Card-feed validation, unified transactions and what is built on them, against plain Python."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from lakegate.plans import reporting, silver

FOLDER = "DataLakeV1/ArrivalHub/PendingValidations/Kartex/"
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z\n?")
NUMBER = (int, Decimal)


def card_record(line: str) -> dict | None:
    try:
        record = json.loads(line, parse_float=Decimal)
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def card_failures(record: dict) -> list[str]:
    """Fields of a card-feed record that break its rules."""
    text = {f: isinstance(record.get(f), str) for f in ("txn_ref", "pan_last4", "currency", "merchant", "mcc", "posted_at", "status")}
    amount = record.get("amount_minor")
    passes = text | {
        "pan_last4": text["pan_last4"] and re.fullmatch(r"[0-9]{4}\n?", record["pan_last4"]),
        "mcc": text["mcc"] and re.fullmatch(r"[0-9]{4}\n?", record["mcc"]),
        "posted_at": text["posted_at"] and TIME.fullmatch(record["posted_at"]),
        "amount_minor": isinstance(amount, NUMBER) and not isinstance(amount, bool) and amount >= 0,
    }
    order = ["txn_ref", "pan_last4", "amount_minor", "currency", "merchant", "mcc", "posted_at", "status"]
    return [f for f in order if not passes[f]]


@pytest.fixture(scope="module")
def card_lines(spark, data_root) -> list[tuple[str, str]]:
    lines = spark.read.parquet(f"{data_root}/sf0.01/txn_lines.parquet").collect()
    return [(r.object_key, r.line) for r in lines if r.object_key.startswith(FOLDER) and r.line.strip()]


def test_card_feed_verdicts(spark, sf001, card_lines):
    expected = Counter()
    for key, line in card_lines:
        record = card_record(line)
        failed = ["_malformed"] if record is None else card_failures(record)
        reference = record.get("txn_ref") if record else None
        expected[key, reference if isinstance(reference, str) else None, "rejected" if failed else "good", tuple(failed)] += 1
    found = Counter((r.object_key, r.txn_ref, r.verdict, tuple(r.failed_rules)) for r in silver.validate_kartex(spark, sf001).collect())
    assert found == expected and found


@pytest.fixture(scope="module")
def unified(spark, data_root) -> list:
    return silver.unify_transactions(spark, f"{data_root}/sf0.01").collect()


def test_unified_card_payments(unified, card_lines):
    latest: dict[str, tuple] = {}
    for _, line in card_lines:
        record = card_record(line)
        if record is not None and not card_failures(record):
            latest[record["txn_ref"]] = max(latest.get(record["txn_ref"], ("", "", {})), (record["posted_at"], line, record), key=lambda x: x[:2])
    expected = {}
    for ref, (posted, _, record) in latest.items():
        try:
            at = datetime.strptime(posted[:19] + posted[20:23], "%Y-%m-%dT%H:%M:%S%f")
        except ValueError:
            continue
        amount = Decimal(record["amount_minor"]).quantize(Decimal(1), ROUND_HALF_UP) / 100
        expected[ref] = (record["pan_last4"].strip(), record["merchant"].strip(), amount, record["currency"].strip().upper(), at, record["status"])
    found = {r.transaction_id: (r.card_last4, r.merchant, r.amount, r.currency, r.transacted_at, r.state) for r in unified if r.source == "Kartex"}
    assert found == expected and found


def test_unified_expenses_are_the_current_ones(spark, sf001, unified):
    current = {r.expenseid: r for r in reporting.expense_latest_state(spark, sf001).collect()}
    found = {r.transaction_id: r for r in unified if r.source == "Tallyo"}
    assert found.keys() <= current.keys() and len(found) > 0.9 * len(current)
    for expense, row in found.items():
        assert (row.state, row.merchant, row.currency) == (current[expense].state, current[expense].seller.strip(), current[expense].currency.strip().upper())


def test_report_totals_equal_their_sources(spark, sf001, unified):
    rows = silver.global_report(spark, sf001).collect()
    named = {r.card_txn_id for r in unified if r.source == "Tallyo"}
    groups = defaultdict(list)
    for r in unified:
        if r.state != "REVERSED" and not (r.source == "Kartex" and r.card_txn_id in named):
            for source in (r.source, "All"):
                groups[f"{r.transacted_at:%Y-%m}", r.currency, source].append(r)
    expected = {k: (len(g), sum(r.amount for r in g), len({r.merchant for r in g})) for k, g in groups.items()}
    assert {(r.month, r.currency, r.source): (r.transactions, r.amount, r.merchants) for r in rows} == expected


def test_matches_and_both_missing_sides(spark):
    """Made-up expenses and payments: repeats, an empty and a null id, other amounts and currencies."""
    schema = "transaction_id string, card_txn_id string, amount decimal(38,2), currency string"
    cents = Decimal("1.00")
    expenses = [("e1", "a", cents, "EUR"), ("e2", "a", cents * 2, "EUR"), ("e3", "", cents, "EUR"), ("e4", None, cents, "EUR"), ("e5", "b", cents, "EUR"), ("e6", "z", cents, "EUR")]
    payments = [("a", "a", cents, "EUR"), ("b", "b", cents, "USD"), ("c", "c", cents, "EUR"), ("", "", cents, "EUR")]
    found = silver.match_payments(spark.createDataFrame(expenses, schema), spark.createDataFrame(payments, schema))
    assert {(r.card_txn_id, r.expense_id, r.status) for r in found.collect()} == {
        ("a", "e1", "matched"),
        ("a", "e2", "differs"),
        ("", "e3", "no_payment"),
        (None, "e4", "no_payment"),
        ("b", "e5", "differs"),
        ("z", "e6", "no_payment"),
        ("c", None, "no_expense"),
        ("", None, "no_expense"),
    }
