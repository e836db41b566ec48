"""Spelling variants against a comparison of all word pairs, over made-up words."""

from __future__ import annotations

import random

import pytest

from runway.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_pairs(counts: dict[str, int]) -> set[tuple]:
    """The same result by comparing every two words."""
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        rows[word] = (n, len(near), counts.get(forms[word]))

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), *rows[w]) for w in counts}


def made_up_counts() -> dict[str, int]:
    pick = random.Random(2)
    counts = {}
    for _ in range(60):
        word = "".join(pick.choice("abcdeéß") for _ in range(pick.randint(5, 9)))
        for _ in range(pick.randint(1, 12)):
            counts[word] = pick.choice([3, 3, 4, 6, 12, 24, 50, 100])
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "a", "b", "é"]) + word[at + pick.choice([0, 1]):]
            word = word if len(word) > 4 else word + "abc"
    return counts | {"x" * 5_000: 3, "x" * 4_999: 9, "x" * 5_001: 20, "stale": 3, "least": 7}


@pytest.mark.parametrize("classes, place_rows", [(spellings.CLASSES, spellings.PLACE_ROWS), (2, 5)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, classes, place_rows):
    monkeypatch.setattr(spellings, "CLASSES", classes)
    monkeypatch.setattr(spellings, "PLACE_ROWS", place_rows)
    counts = made_up_counts()
    want = all_pairs(counts)
    assert sum(form is not None and root != form for _, form, root, *_ in want) > 5
    table = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, form int")
    got = spellings.group_spellings(table)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == want


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Don't ÉTÉ naïve×x 北京 a1b"), (2, None), (3, ""), (4, "no-one")],
                                 "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in spellings.words(docs).collect()]
    assert got == [(1, "don"), (1, "t"), (1, "ÉtÉ"), (1, "naïve×x"), (1, "a"), (1, "b"), (4, "no"), (4, "one")]


def test_only_long_and_frequent_words_count(spark):
    found = spark.createDataFrame([(1, w) for w in ["apple"] * 3 + ["pears"] * 2 + ["figs"] * 9],
                                  "doc_id long, word string")
    assert [tuple(r) for r in spellings.frequent_words(found).collect()] == [("apple", 3)]


def test_an_empty_table_has_no_groups(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
