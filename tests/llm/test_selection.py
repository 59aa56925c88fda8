"""Importance resampling, quality rules and spelling variants against plain-Python versions."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from docmart.llm import importance, rules, spelling
from docmart.session import run_dir

WORDS = "stone river cloud garden window paper mountain signal copper velvet harbor lantern meadow the of and".split()


def sentence(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    # The column score clashes with a result's name; one id and one text repeat, some values are NULL.
    rows = [(i, sentence(i % 70, 10 + i)) for i in range(90)]
    rows += [(5, sentence(5, 15)), (5, sentence(5, 15)), (None, sentence(1, 40)), (200, None), (201, ""), (202, " \n\t ")]
    rows += [(203, "é" * 90 + " ÉÀ x1-Y " + "stone " * 30), (204, sentence(8, 5000)), (205, "a\nb c\n\nb c\nb c \n" * 9)]
    return spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double").cache()


def lower(text):
    return (text or "").encode().lower().decode()


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_draws_the_highest_scores(spark, docs, longest):
    target = spark.createDataFrame([("stone river and more",), (None,), ("the river",)], "text string")
    got = importance.resample(spark, docs, target, run_dir(spark, "test"), percent=20, buckets=50, longest=longest, seed=3).collect()

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(w), [zlib.crc32(" ".join(w[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for r in target.collect() for b in features(r.text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected = []
    for i, n, found in rows:
        h = int(hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = able[: 20 * len(able) // 100]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(expected, key=key)
    assert [tuple(r)[:5] for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == drawn
    assert sorted(r.rank for r in got if r.rank) == list(range(1, len(drawn) + 1))


def test_selection_with_ties_and_without_rows(spark, docs):
    keys = [(int(a), int(b)) for a, b in np.random.default_rng(1).integers(0, 9, (400, 2))]
    table = spark.createDataFrame(keys, "a long, b long").repartition(7).cache()
    assert [importance.kth_key(table, k) for k in (1, 2, 137, 399, 400)] == [sorted(keys)[k - 1] for k in (1, 2, 137, 399, 400)]
    none = docs.limit(0)
    assert importance.resample(spark, none, none, run_dir(spark, "test")).count() == 0
    assert importance.resample(spark, docs, none, run_dir(spark, "test")).filter("rank is not null").count() > 0


def test_text_counts_match_plain_python(docs):
    def counts(text):
        text = text or ""
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(8)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    got = rules.judged(docs).collect()
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[f] for f in fields)) for r in got) == Counter((r.doc_id, *counts(r.text)) for r in docs.collect())
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)


def test_rules_keep_prose_and_drop_junk(spark):
    # Made-up texts: prose, then the same words spoilt in one way each.
    prose = sentence(4, 60)
    texts = [prose, prose.replace(" ", " ## "), prose.upper(), " ".join("qzx" for _ in prose.split()), sentence(4, 19), None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in rules.judged(table).filter("kept").collect()} == {0}
    assert rules.judged(table, rules=()).filter("kept").count() == 3  # without rules only the base counts
    assert rules.judged(table.limit(0)).count() == 0


def one_change(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = ["".join(rng.choice(list("abé"), n)) for n in rng.integers(6, 10, 150)] + ["aaaaaaa", "aaaaaaaa", "abababab"]
    times = Counter({w: int(n) for w, n in zip(base, rng.choice([5, 6, 30, 200, 1500], len(base)))})
    times.update({"lantern": 900, "lanterm": 100, "lantrm": 9, "rare": 50, "seldom": 4})
    rows = [((f"{w}, {w.upper()}" if w.isascii() else f"{w} {w}") + f" {w}" * (n - 2), 1) for w, n in times.items()]
    table = spark.createDataFrame([*rows, (None, 1), ("", 1), ("12 - ?", 1)], "text string, word int").repartition(5)
    words = {w: n for w, n in times.items() if len(w) >= 6 and n >= 5}
    near = {w: set() for w in words}
    for a, b in combinations(words, 2):
        if one_change(a, b):
            near[a].add(b), near[b].add(a)
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda x: (-words[x], x), default=None)
        if top and words[top] >= 5 * words[w]:
            form[w] = top

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling.spelling_variants(spark, table, run_dir(spark, "test")).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert root("lantrm") == "lantern"
    assert spelling.spelling_variants(spark, table.limit(0), run_dir(spark, "test")).count() == 0
