"""Plain-Python versions of the intake rules, for checking the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, ROUND_HALF_UP

import duckdb

PENDING_TALLYO = "DataLakeV1/ArrivalHub/PendingValidations/Tallyo/"
DELIVERED = "/ArrivalHub/Delivered/"
SELECTION = "DataLakeV1/ArrivalHub/PendingSelection/"
VALIDATIONS = "DataLakeV1/ArrivalHub/PendingValidations/"
RUN_AT = dt.datetime(2024, 3, 1)


def rows(folder: str, table: str, sql: str = "*") -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rel = con.sql(f"SELECT {sql} FROM read_parquet('{folder}/{table}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def rules(folder: str) -> list[dict]:
    return sorted(rows(folder, "field_rules"), key=lambda r: r["rule_id"])


def failed_rules(line: str, rule_rows: list[dict]) -> list[str]:
    try:
        rec = json.loads(line)
    except ValueError:
        return ["_malformed"]
    if not isinstance(rec, dict):
        return ["_malformed"]
    fails = []
    for r in rule_rows:
        x = rec.get(r["field"])
        kind = r["check_kind"]
        if kind == "string":
            ok = isinstance(x, str)
        elif kind in ("timestamp", "number"):
            ok = isinstance(x, str) and re.match(r["pattern"], x) is not None
        else:
            ok = isinstance(x, (int, float)) and not isinstance(x, bool) and r["min_value"] <= x <= r["max_value"]
        if not ok:
            fails.append(r["field"])
    return fails


def is_blank(line: str) -> bool:
    return re.fullmatch(r"[ \t\n\x0b\f\r]*", line) is not None


def amount(text: str) -> Decimal:
    t = text[:-1] if text.endswith("\n") else text
    return Decimal(t)


def cents(text: str) -> Decimal:
    return amount(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def good_records(folder: str) -> list[dict]:
    rr = rules(folder)
    out = []
    for r in rows(folder, "txn_lines"):
        if r["object_key"].startswith(PENDING_TALLYO) and not is_blank(r["line"]) and not failed_rules(r["line"], rr):
            rec = json.loads(r["line"])
            rec["_object_key"] = r["object_key"]
            rec["_line"] = r["line"]
            out.append(rec)
    return out


def tag(tags, key):
    hits = [t["value"] for t in (tags or []) if t["key"] == key]
    return hits[-1] if hits else None


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo is not None else ts


def file_flow(folder: str) -> dict[str, dict]:
    """Listing, triage at RUN_AT, then promotion two minutes later: the state of every listed file."""
    allowed = {r["source_id"] for r in rows(folder, "source_allowlist")}
    state = {}
    for r in rows(folder, "object_inventory"):
        k = r["object_key"]
        if k.endswith("/"):
            continue
        state[k] = {"key": k, "status": tag(r["tags"], "ProcessStatus"), "moves": 0, "lm": naive(r["last_modified"]),
                    "triage": None, "promoted": False}
    stamp = RUN_AT.strftime("%Y%m%d_%H%M%S")
    for s in state.values():
        k = s["key"]
        if DELIVERED not in k:
            continue
        p = k.split("/")
        src, name, root = p[-2], p[-1], "/".join(p[:-3])
        ok_src, ok_ext = src in allowed, k.endswith(".json")
        if ok_src and ok_ext:
            status, dest = "PendingSelection", f"{root}/PendingSelection/{src}/{stamp}_{name}"
        elif ok_src:
            status, dest = "Rejected", f"{root}/Rejected/{src}/{stamp}_{name}"
        else:
            status, dest = "Rejected", f"{root}/Rejected//{stamp}_<uuid>_{name}"
        s["triage"], s["triage_dest"] = status, dest
        s["status"] = status
        if "PlaceHolder" not in k:
            s["key"], s["moves"], s["lm"] = dest, s["moves"] + 1, RUN_AT
    as_of = RUN_AT + dt.timedelta(minutes=2)
    for s in state.values():
        k = s["key"]
        if not k.startswith(SELECTION) or k.endswith("/") or s["lm"] > as_of - dt.timedelta(minutes=2):
            continue
        p = k.split("/")
        src, name = p[-2], p[-1]
        if src in allowed and k.endswith(".json"):
            s["status"], s["promoted"] = "PendingValidations", True
            if "PlaceHolder" not in k:
                s["key"], s["moves"], s["lm"] = f"{VALIDATIONS}{src}/{name}", s["moves"] + 1, as_of
    return state


UUID_IN_KEY = re.compile(r"_[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}_")


def mask_uuid(key: str | None) -> str | None:
    return None if key is None else UUID_IN_KEY.sub("_<uuid>_", key, count=1)
