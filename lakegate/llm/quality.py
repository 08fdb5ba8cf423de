"""Quality rules: one pass writes failure bits, versioned policies read them.

``rule_ledger`` measures every text once and stores, per document, the
measurements and one bit per failed rule. A policy is a set of rules, so a new
policy version, or the effect of leaving one rule out, needs only bit
operations over the ledger and never the texts again.

A null or empty text has no words. Equal rows each get their own ledger row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm.texts import run_folder, saved
from lakegate.operators.fence import fence

#: Words in the windows whose repetition within a text is measured.
WINDOW = 5
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Each rule by name; its position is its bit in the ledger, so new rules go last.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
}

#: Rules that reject a document, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "long_words"),
}


def rule_mask(policy: str) -> int:
    """The ledger bits of a policy's rules."""
    bits = {name: 1 << i for i, name in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def _covered(starts: Column) -> Column:
    """How many words the windows at these ascending start positions cover."""
    return F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("total")),
        lambda acc, at: F.struct(
            at.alias("last"), (acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total")
        ),
        lambda acc: acc["total"],
    )


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of every text, beside ``keep``.

    Windows are compared by a 64-bit hash within one text only.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    split = fence(
        docs.select(
            *[docs[c] for c in keep],
            F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("__words"),
            F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)).alias("__lines"),
            (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        )
    )
    words = F.col("__words")
    hashes = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]),
    )
    counted = fence(
        split.select(
            *keep,
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            "n_symbols",
            F.size("__lines").cast("long").alias("n_lines"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
            hashes.alias("__hashes"),
        )
    )
    repeats = F.size(F.array_distinct("__hashes")) < F.size("__hashes")
    placed = F.sort_array(F.transform("__hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    ordered = fence(counted.withColumn("__hashes", F.when(repeats, placed)))
    windows = F.col("__hashes")
    again = F.filter(
        windows,
        lambda w, i: F.coalesce(w["h"] == F.get(windows, i - 1)["h"], F.lit(False))
        | F.coalesce(w["h"] == F.get(windows, i + 1)["h"], F.lit(False)),
    )
    covered = _covered(F.sort_array(F.transform(again, lambda w: w["at"])))
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__hashes")


def rule_ledger(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Measurements plus ``failed_rules``, one bit per rule of ``RULES`` that a text fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return fence(measure(docs, keep, text)).withColumn("failed_rules", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those only it rejects.

    ``n_only`` is how many more documents the policy would keep without the
    rule. An empty ledger gives zeros.
    """
    mask = F.col("failed_rules").bitwiseAND(F.lit(rule_mask(policy)))
    counts = []
    for i, name in enumerate(RULES):
        if name in POLICIES[policy]:
            failing = F.count_if(mask.bitwiseAND(F.lit(1 << i)) != 0)
            counts.append(
                F.struct(
                    F.lit(name).alias("rule"), failing.alias("n_failed"), F.count_if(mask == (1 << i)).alias("n_only")
                )
            )
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def stored_ledger(docs: DataFrame) -> DataFrame:
    """The ledger of these documents, written as a table so that policies and ablations never read texts."""
    return saved(rule_ledger(docs, ["doc_id"]), f"{run_folder(docs.sparkSession, 'quality')}/ledger")


def verdicts(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per document of a ledger: its measurements, the base verdict and the policy's verdict."""
    measured = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base = passes("base")
    return ledger.select("doc_id", *measured, (~base).alias("base_failed"), (base & passes(policy)).alias("kept"), "failed_rules")


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    columns = docs.columns
    carried = docs.select(F.struct(*[docs[c] for c in columns]).alias("__doc"))
    return rule_ledger(carried, ["__doc"], "__doc.text").where(passes(policy)).select("__doc.*")
