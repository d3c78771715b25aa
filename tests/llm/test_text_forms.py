"""Fill-in-the-middle texts and spelling variants against brute force. All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import pyarrow as pa
import pytest

from geomonitor.llm import spelling_variants as spelling
from geomonitor.llm.fill_in_middle import fill_in_middle, restored_text
from geomonitor.llm.suffix_ranks import WordIndex
from geomonitor.llm.tables import prepared

DOCS = "doc_id bigint, text string, form string, n int, word string, output string"
TEXTS = ["", None, "a", "éa\x00b\r\n\n漢🙂 zz9Z", "has a <P> mark", "<S", "<<M", "two words", "x" * 5000, "- " * 3000]


def middle_of(doc_id, text):
    """Form and output of one document, in plain Python."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middles(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "clash", 1, None, None) for k in range(200)]
    rows += rows[:3]
    docs = prepared(spark).createDataFrame(rows, DOCS)
    got = fill_in_middle(docs).withColumn("restored", restored_text()).collect()
    want = sorted((r[0], *middle_of(r[0], r[1] or ""), r[1] or "") for r in rows)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0
    assert fill_in_middle(docs.limit(1).selectExpr("cast(null as bigint) doc_id", "'some text' text")).withColumn("restored", restored_text()).first().restored == "some text"


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


@pytest.mark.parametrize("letters", ["ab", "abcé"])
def test_index_finds_each_pair_once(letters):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(150)})
    queries = words + ["zz", "".join(rng.choices(letters, k=6)) + "z"]
    found = []
    for step in (1, -1):
        index = WordIndex(pa.array([w[::step] for w in words]))
        found += [(queries[q], words[w]) for q, w in zip(*index.one_edit_away(pa.array([w[::step] for w in queries]), step < 0))]
    assert sorted(found) == sorted((q, w) for q in queries for w in words if one_edit(q, w))


@pytest.mark.parametrize("block_words", [50_000, 7])
def test_spelling_variants(spark, monkeypatch, block_words):
    """Small blocks deal one file over several."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = random.Random(2)
    counts = collections.Counter({"colour": 40, "color": 20, "colors": 5, "colou": 4, "rare": 90, "colore": 2, "ÉtAgé".lower(): 8, "étagé": 3})
    for _ in range(150):
        counts["colo" + "".join(rng.choices("rsu", k=rng.randint(1, 4)))] += rng.choice([1, 3, 7, 15])
    words = prepared(spark).createDataFrame([(w, 1, None) for w, n in counts.items() for _ in range(n)] + [(None, 1, None)], "word string, n int, form string")
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    form = {}
    for w, n in kept.items():
        best = min(near[w], key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 2 * n:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling.spelling_variants(words).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()), key=str)
    assert any(root(w) != form[w] for w in form)


def test_letter_runs_and_no_words(spark):
    docs = prepared(spark).createDataFrame([(1, "It's ÉTÉ-time, 3x\tÀÿ", None, 1, "clash", None), (2, None, None, 1, None, None), (3, "漢 12", None, 1, None, None)], DOCS)
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["it", "s", "ÉtÉ", "time", "x", "Àÿ"]
    assert spelling.spelling_variants(spelling.letter_runs(docs)).count() == 0
