"""Removal of repeated line passages, over texts made up for the tests."""

from __future__ import annotations

import random

from runway.llm import line_chunks

WORDS = "the of and river stone café naïve market 7 light—house window tree".split()


def cut(spark, texts: list) -> list:
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    rows = sorted(line_chunks.remove_repeated_chunks(docs).collect())
    assert [(r.doc_id, r.key) for r in rows] == [(i, "kept") for i in range(len(texts))]
    for row, text in zip(rows, texts):
        assert row.n_lines == (0 if text is None else text.count("\n") + 1)
        left = row.n_lines - row.n_removed_lines
        assert (row.text or "").count("\n") + 1 == max(left, 1)
    return [r.text for r in rows]


def line(pick: random.Random, size: int = 18) -> str:
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(size))


def test_equals_a_plain_version_of_the_rule(spark):
    pick = random.Random(2)
    pool = [line(pick, pick.randint(2, 40)) for _ in range(40)] + ["", " ", "}", "}"]
    passages = [[pick.choice(pool) for _ in range(pick.randint(3, 12))] for _ in range(12)]
    texts = []
    for i in range(80):
        own = lambda: [line(pick) for _ in range(pick.randint(0, 3))]
        texts.append("\n".join(own() + pick.choice(passages) + own() + pick.choice(passages)))
    texts += [texts[3], "", None, "}\n" * 400, "same words on each line, again and again and again\n" * 30]

    places = {}
    found = []
    for doc, text in enumerate(texts):
        lines = (text or "").encode().split(b"\n")
        for c in map(line_chunks.Chunks._make, zip(*line_chunks.chunks(lines))):
            content = tuple(lines[c.first_line:c.end_line])
            places.setdefault(content, (doc, c))
            found.append((doc, c, content))
    # Equal texts count as one document only if they share their id.
    gone = {}
    for doc, c, content in found:
        first_doc, first = places[content]
        start, end = c.first_line, c.end_line
        if doc != first_doc:
            start = c.line_before if c.hash_before == first.hash_before else start
            end = c.line_after if c.hash_after == first.hash_after else end
        elif start < first.end_line:
            continue
        gone.setdefault(doc, set()).update(range(start, end))
    want = [None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone.get(doc, ()))
            for doc, t in enumerate(texts)]
    assert sum(map(len, gone.values())) > 300
    assert cut(spark, texts) == want


def test_passages_are_found_wherever_they_stand(spark):
    pick = random.Random(3)
    texts, planted = [], []
    for length in [*range(3, 11)] * 15:
        passage = [line(pick) for _ in range(length)]
        for copy in range(2):
            texts.append("\n".join([line(pick) for _ in range(pick.randint(0, 5))] + passage
                                   + [line(pick) for _ in range(pick.randint(0, 5))]))
        planted.append((len(texts) - 1, passage))
    left = cut(spark, texts)
    assert left[::2] == texts[::2]
    whole = [not set(passage) & set(left[doc].split("\n")) for doc, passage in planted]
    assert sum(whole) >= 0.9 * len(planted)
    # A passage a line longer than a chunk is always found, and nothing else goes.
    assert all(gone for gone, (_, passage) in zip(whole, planted) if len(passage) > line_chunks.MIN_LINES)
    own = lambda text, passage: [x for x in text.split("\n") if x and x not in passage]
    assert all(own(texts[doc], passage) == own(left[doc], passage) for doc, passage in planted)


def test_unrelated_source_code_stays_whole(spark):
    code = ["int {0}(int {0}_x) {{\n  while ({0}_x > 0) {{\n    if ({0}_x % 2) {{\n      {0}_x -= 1;\n    }}\n  }}\n"
            "  return 0;\n}}\n".format(name) for name in ("alpha", "beta", "gamma")]
    python = [f"from __future__ import annotations\n\nimport os\nimport sys\n\n\ndef {name}(self):\n    return None\n"
              for name in ("alpha", "beta")]
    assert cut(spark, code + python) == code + python
