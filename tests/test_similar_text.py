"""Similar texts and rate shifts, against versions that try every possibility."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from runway.operators.similar_text import join_similar
from runway.plans.shifts import best_stretches
from runway.queries import history
from runway.sources.landed import read_airport_lookup, read_landed_rows


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_finds_every_pair_within_the_limit(spark, edits):
    pick = random.Random(4)
    texts = lambda n: ["".join(pick.choice("abé") for _ in range(pick.randint(0, 8))) for _ in range(n)] + [None]
    left, right = texts(60), texts(60)
    got = join_similar(spark.createDataFrame([(i, t) for i, t in enumerate(left)], "i int, a string"),
                       spark.createDataFrame([(i, t) for i, t in enumerate(right)], "j int, b string"), "a", "b", edits)
    want = sorted((i, j, edits_between(a, b)) for i, a in enumerate(left) for j, b in enumerate(right)
                  if None not in (a, b) and edits_between(a, b) <= edits)
    assert len(want) > 20 and sorted((r.i, r.j, r.edits) for r in got.collect()) == want


def test_city_spellings_match_the_reference_list(spark, small_dir):
    rows, lookup = read_landed_rows(spark, small_dir), read_airport_lookup(spark, small_dir)
    plain = lambda text: text.split(",")[0].strip().lower()
    cities = {plain(x) for r in rows.select("ORIGIN_CITY_NAME", "DEST_CITY_NAME").distinct().collect() for x in r}
    known = [(r.airport_id, plain(r.city_name)) for r in lookup.collect()]
    want = {(c, i, k, edits_between(c, k)) for c in cities for i, k in known if abs(len(c) - len(k)) <= 2}
    got = history.city_spelling_matches(spark, small_dir).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == {w for w in want if w[3] <= 2}


def test_stretches_cost_least_of_all_cuts():
    pick = random.Random(1)
    cost = lambda n, k: -sum(x * math.log(x / n) for x in (k, n - k) if x)
    for _ in range(60):
        days = pick.randint(1, 9)
        flights = [pick.randint(1, 40) for _ in range(days)]
        cancelled = [min(n, int(n * pick.choice([0, 0, 0.5, 1]))) for n in flights]
        cuts = [(0, *c) for size in range(days) for c in itertools.combinations(range(1, days), size)]
        total = lambda c: sum(cost(sum(flights[a:b]), sum(cancelled[a:b])) for a, b in zip(c, (*c[1:], days))) \
            + 2 * math.log(days) * (len(c) - 1)
        best = min(map(total, cuts))
        want = min((c for c in cuts if total(c) < best + 1e-7), key=lambda c: (len(c), c))
        assert tuple(best_stretches(np.array(flights), np.array(cancelled))) == want


def test_an_even_series_is_one_stretch_and_a_jump_is_found():
    flights = np.full(100, 50)
    assert best_stretches(flights, np.full(100, 2)) == [0]
    assert best_stretches(flights, np.where(np.arange(100) < 60, 2, 25)) == [0, 60]
