"""Every column of the corpus jobs against plain-Python versions, over whole tables with odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from docmart.llm import jobs
from docmart.llm.main_text import main_text
from docmart.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACE = "[\x20\x09-\x0d]+"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def documents(spark, odd):
    return read_table(spark, odd, "documents").select("doc_id", "text", "lang").collect()


def lower(text):
    return (text or "").translate(UPPER)


def spaced(text):
    return [w for w in re.split(SPACE, lower(text)) if w]


def remainder(doc_id, modulus):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % modulus


def same(rows, expected):
    """Equal rows, in any order and as often."""
    assert Counter(map(tuple, rows)) == Counter(expected)


def test_benchmark_passages(spark, odd, documents):
    windows = defaultdict(set)
    for item in read_table(spark, odd, "benchmark").collect():
        words = WORD.findall(lower(item.text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item.item_id))
    expected = []
    for doc in documents:
        words, hit, items = WORD.findall(lower(doc.text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                found = windows.get(tuple(words[i : i + size]))
                if found:
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((doc.doc_id, len(words), len(hit), len(items), digest, bool(hit)))
    got = jobs.find_benchmark_passages(spark, odd)
    assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    same(got.collect(), expected)


def test_equal_texts(spark, odd, documents):
    groups = defaultdict(list)
    for doc in documents:
        groups[re.sub(SPACE, "", doc.text or "")].append(doc)
    expected = []
    for text, docs in groups.items():
        keep = min(docs, key=lambda d: (-len(d.text or ""), d.doc_id is None, d.doc_id or 0)).doc_id
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(d.doc_id, keep, len(docs), digest) for d in docs]
    got = jobs.deduplicate_texts(spark, odd).collect()
    same([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], expected)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept}) and all(r.doc_id == r.keep_id for r in kept)


def test_near_copies(spark, odd, documents):
    sets = []
    for doc in documents:
        words = spaced(doc.text)
        sets.append(frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset())
    group = {s: s for s in sets}

    def root(s):
        while group[s] != s:
            s = group[s]
        return s

    for a, b in combinations([s for s in group if s], 2):
        if 100 * len(a & b) >= 80 * len(a | b):
            group[root(a)] = root(b)
    smallest = {}
    for doc, s in zip(documents, sets):
        if s and doc.doc_id is not None:
            smallest[root(s)] = min(doc.doc_id, smallest.get(root(s), doc.doc_id))
    expected = [(d.doc_id, len(s), smallest.get(root(s)) if s else d.doc_id) for d, s in zip(documents, sets)]
    same(jobs.find_near_copies(spark, odd).select("doc_id", "n_shingles", "component_id").collect(), expected)


def test_text_probability_counts_and_base(spark, odd, documents):
    texts = [(d.doc_id, remainder(d.doc_id, 5) == 1, [*spaced(d.text), None]) for d in documents]  # None: the end
    times = Counter(w for _, held_out, words in texts if not held_out for w in words)
    total = sum(times.values())
    whole = math.log10(total + 0.5 * (len(times) + 1))
    plain = lambda doc_id, held_out, n, known, train, base: (str(doc_id), held_out, n, known, train, round(base, 4))
    expected = [
        plain(i, held_out, len(words), sum(times[w] > 0 for w in words), total, sum(math.log10(times[w] + 0.5) - whole for w in words))
        for i, held_out, words in texts
    ]
    got = jobs.score_probability(spark, odd).collect()
    found = [plain(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got]
    for a, b in zip(sorted(found), sorted(expected), strict=True):
        assert a[:5] == b[:5] and math.isclose(a[5], b[5], abs_tol=1e-3)
    assert all(r.score < 0 for r in got)


@pytest.mark.parametrize("job,modulus,rest", [(jobs.score_quality, 5, 0), (jobs.score_toxicity, 4, 2)])
def test_classifiers_return_every_document(spark, odd, documents, job, modulus, rest):
    got = job(spark, odd).collect()
    same([(r.doc_id, r.held_out) for r in got], [(d.doc_id, remainder(d.doc_id, modulus) == rest) for d in documents])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)


def test_languages(spark, odd, documents):
    got = jobs.detect_language(spark, odd).collect()
    same([(r.doc_id, r.held_out) for r in got], [(d.doc_id, remainder(d.doc_id, 5) == 0) for d in documents])
    learned = {d.lang for d in documents if remainder(d.doc_id, 5) and d.lang is not None and d.text is not None}
    assert {r.lang_pred for r in got} <= learned | {"und"} and all(0 <= r.score <= 1 for r in got)
    lettered = Counter(d.doc_id for d in documents if any(c.isalpha() for c in d.text or ""))
    assert Counter(r.doc_id for r in got if r.lang_pred != "und") == lettered


def test_main_text_of_every_page(spark, odd):
    pages = [(p.page_id, p.url, main_text(p.html)) for p in read_table(spark, odd, "pages").collect()]
    same(jobs.extract_main_text(spark, odd).select("page_id", "url", "text", "n_chars").collect(), [(*p, len(p[2])) for p in pages])


def test_token_counts(spark, odd, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(jobs.default_tokenizer())
    expected = []
    for d in documents:
        n = len(plain.encode(d.text or "", add_special_tokens=False).ids)
        expected.append((d.doc_id, len((d.text or "").encode()), n, n > 512))
    same(jobs.count_tokens(spark, odd).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect(), expected)
