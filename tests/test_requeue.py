"""Moving quarantined records after a rule change: whole, once, and safe to stop."""

from __future__ import annotations

from collections import Counter

import pytest

from lakegate.functions.rules import load_rules
from lakegate.plans import inputs, requeue
from lakegate.plans.validation import rejected_records, run_validation
from lakegate.sinks import versions
from lakegate.workspace import Lake


@pytest.fixture()
def changed(spark, sf0001):
    return load_rules(inputs.table(spark, sf0001, "rule_sets"), "txn_v2")


@pytest.fixture()
def lake(spark, sf0001) -> Lake:
    lake = Lake.fresh(spark, "requeue_test")
    run = run_validation(spark, inputs.pending_lines(spark, sf0001), inputs.txn_rules(spark, sf0001), lake)
    requeue.publish_validation(spark, lake, run.quarantine_path)
    return lake


def contents(spark, lake, rules) -> tuple[Counter, Counter]:
    good, bad = requeue.validated_records(spark, lake, rules), requeue.quarantined_records(spark, lake, rules)
    return Counter(map(tuple, good.collect())), Counter(r.raw_line for r in bad.collect())


def test_moves_what_passes_and_keeps_the_rest(spark, sf0001, lake, changed):
    good, bad = contents(spark, lake, changed)
    result = requeue.requeue(spark, lake, changed).collect()
    now_good, now_bad = contents(spark, lake, changed)
    moved = [r for r in result if r.moved]
    assert 0 < len(moved) < len(result) == bad.total()
    assert all(bool(r.failed_rules) != r.moved for r in result)
    assert now_bad == Counter(r.raw_line for r in result if not r.moved)
    assert good <= now_good and now_good.total() == good.total() + len(moved)
    assert Counter(r.raw_line for r in result) == Counter(r.raw_line for r in rejected_records(spark, sf0001).collect())


def test_second_run_moves_nothing(spark, lake, changed):
    requeue.requeue(spark, lake, changed)
    before, log = contents(spark, lake, changed), lake.path(requeue.LOG)
    version = versions.latest(spark, log)
    assert not any(r.moved for r in requeue.requeue(spark, lake, changed).collect())
    assert contents(spark, lake, changed) == before and versions.latest(spark, log) == version


@pytest.mark.parametrize("stop", ["write_quarantine", "publish"])
def test_run_stopped_midway_changes_nothing_and_can_restart(spark, lake, changed, monkeypatch, stop):
    before = contents(spark, lake, changed)

    def fails(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(requeue.files if stop == "write_quarantine" else requeue.versions, stop, fails)
        with pytest.raises(RuntimeError, match="stopped"):
            requeue.requeue(spark, lake, changed)
    assert contents(spark, lake, changed) == before
    moved = sum(r.moved for r in requeue.requeue(spark, lake, changed).collect())
    good, bad = contents(spark, lake, changed)
    assert moved and good.total() == before[0].total() + moved and bad.total() == before[1].total() - moved


def test_two_jobs_cannot_publish_the_same_version(spark, scratch):
    versions.publish(spark, scratch + "/log", 0, {"a": ["x"]})
    with pytest.raises(Exception, match="exists"):
        versions.publish(spark, scratch + "/log", 0, {"a": ["y"]})
    assert versions.latest(spark, scratch + "/log") == (0, {"a": ["x"]})
