"""Applying a function to every text of a table."""

from __future__ import annotations

from lakegate.llm.texts import map_texts


def test_results_are_held_for_few_texts_at_a_time(spark):
    def make():
        held = [0]

        class Copy(str):
            def __init__(self, text: str) -> None:
                held[0] += 1

            def __del__(self) -> None:
                held[0] -= 1

        return lambda text: (Copy(text), held[0])

    docs = spark.range(0, 5001, 1, 1).selectExpr("id", "concat('text ', id) AS text")
    rows = map_texts(docs, ["id"], ["text"], "copy string, held long", make).collect()
    assert [(r["id"], r["copy"]) for r in rows] == [(i, f"text {i}") for i in range(5001)]
    assert max(r["held"] for r in rows) <= 1000


def test_no_texts(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert map_texts(docs, ["id"], ["text"], "size long", lambda: lambda text: (len(text),)).collect() == []
