"""A small corpus folder, made up for the tests, with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import SparkSession

WORDS = ("the of and river stone café naïve market 7 light—house window tree Straße Winter winter wintr "
         "windov windows harbour harbor zzz mañana 北京市 A1b2 x").split()


def documents(seed: int = 5, n: int = 80) -> list[tuple]:
    """(doc_id, text, lang, source, n_chars): copies, shared passages, empty, null and very long texts."""
    pick = random.Random(seed)
    text = lambda size: "".join(pick.choice(WORDS) + pick.choice([" ", " ", "  ", "\n", "\t", ", "]) for _ in range(size))
    shared = [text(size) for size in (30, 60, 90)]
    texts = [text(pick.randint(1, 80)) + pick.choice(shared) + text(pick.randint(0, 40)) for _ in range(n)]
    texts += texts[:5] + [texts[6].replace("river", "lake", 1), "", " \n ", "a", "x" * 3_000, "é" * 700, None]
    texts.append(text(20_000))
    return [(i * 7, t, "en", pick.choice(["a", "b", "ç", None]), len(t or "")) for i, t in enumerate(texts)]


def write_documents(spark: SparkSession, folder: str, rows: list[tuple]) -> None:
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
