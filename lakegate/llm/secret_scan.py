"""Secret scanning with corpus-wide ownership of each candidate.

Every text is searched for credential assignments, access key ids, long hex
strings and private key blocks. Each candidate's hash is counted over distinct
repositories and owners: a value that many owners hold is an example copied from
documentation, one that a single owner holds looks live.

Values leave a task only as SHA-256 hashes. A null text is empty. A missing
repository or owner counts as one unknown party.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.texts import map_texts, run_folder, saved

#: A key block up to its END line, or as far as headers and base64 go where that is missing. Line breaks may be escaped.
KEY_BLOCK = re.compile(
    r"""-----BEGIN\x20(?:[A-Z]{1,20}\x20)?PRIVATE\x20KEY(?:\x20BLOCK)?-----
    (?:(?:(?!-----BEGIN\x20)[\s\S])*?-----END\x20(?:[A-Z]{1,20}\x20)?PRIVATE\x20KEY(?:\x20BLOCK)?-----
    |(?:(?:\s|\\+[nrt])*+[A-Za-z-]++:[^\n\\]*+(?:\n|(?:\\+[nr])+))*+(?:[A-Za-z0-9+/=\s]|\\+[nrt/])*+)""",
    re.VERBOSE,
)
#: Pattern of each kind, the group that holds the value, and the value's least length.
KINDS: dict[str, tuple[re.Pattern[str], int, int]] = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
    "private_key": (KEY_BLOCK, 0, 24),
}
BASE = ("assign", "access", "hex")
SPAN = "struct<kind:string,start:int,end:int,value_hash:string>"


def key_body(block: str) -> str:
    """The base64 text of a key block, the same however its lines are broken."""
    lines = re.sub(r"\\+[nrt]", "\n", re.sub(r"-----[A-Z ]+-----", "\n", block))
    return re.sub(r"[^A-Za-z0-9+/=]", "", re.sub(r"(?m)^[^\w\n]*[A-Za-z-]+:.*$", "", lines))


def find_secrets(text: str | None) -> tuple[list[dict]]:
    """Candidates of a text by start, then kind; offsets count characters, ends are exclusive."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        for m in pattern.finditer(text or ""):
            value = key_body(m[group]) if kind == "private_key" else m[group]
            if len(value) >= least:
                digest = hashlib.sha256(value.encode()).hexdigest()
                found.append((m.start(), order, {"kind": kind, "start": m.start(), "end": m.end(), "value_hash": digest}))
    return ([span for _, _, span in sorted(found, key=lambda f: f[:2])],)


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners per ``value_hash``, from rows with ``repository`` and ``owner``."""
    parties = candidates.select(
        "value_hash", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("repository", "owner")]
    ).distinct()
    return parties.groupBy("value_hash").agg(
        F.count_distinct("repository").alias("n_repositories"), F.count_distinct("owner").alias("n_owners")
    )


def scan_secrets(
    docs: DataFrame, repository: str = "source", owner: str = "source", shared_by: int = 3, text: str = "text"
) -> DataFrame:
    """Per document: its ``spans``, how many candidates look live and how many are shared examples.

    A candidate is an example once ``shared_by`` owners hold it.
    """
    folder = run_folder(docs.sparkSession, "secrets")
    named = docs.select(
        docs["doc_id"], docs[repository].alias("repository"), docs[owner].alias("owner"), docs[text].alias("__text")
    )
    keep = ["doc_id", "repository", "owner"]
    found = saved(
        map_texts(named, keep, ["__text"], f"spans array<{SPAN}>", lambda: find_secrets).withColumn("row", F.uuid()),
        f"{folder}/found",
    )
    single = found.select("row", "repository", "owner", F.explode("spans").alias("s")).select("*", "s.value_hash")
    owners = saved(ownership(single), f"{folder}/owners")
    judged = (
        single.join(owners, "value_hash")
        .groupBy("row")
        .agg(
            F.count_if(F.col("n_owners") < shared_by).alias("n_live"),
            F.count_if(F.col("n_owners") >= shared_by).alias("n_example"),
        )
    )
    return found.join(judged, "row", "left").select(
        "doc_id", "spans", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example")]
    )
