"""Corpus operators against brute force, round trips and planted cases.

All texts are made up for the tests.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from geomonitor.llm.embedding_dedup import similar_vectors
from geomonitor.llm.fingerprints import similar_by_fingerprint
from geomonitor.llm.jaccard_join import keep_one_of_each, similar_documents
from geomonitor.llm.language_id import identify_languages, keep_identified, language_samples
from geomonitor.llm.license_templates import compile_template, scan_licenses, word_hash
from geomonitor.llm.license_texts import LICENSE_TEXTS
from geomonitor.llm.packing import plan_sequences, seat, seats
from geomonitor.llm.paragraph_dedup import repeated_passages
from geomonitor.llm.personal_data import find_personal_data, mask_personal_data, trusted_patterns
from geomonitor.llm.recurrent_lm import RecurrentModel, _adapt, gradients, score
from geomonitor.llm.sequence_packing import pack_documents
from geomonitor.llm.source_mixing import apply_mix, mix_sources
from geomonitor.llm.tables import prepared
from geomonitor.llm.text_scoring import Vocabulary, fit_model, score_texts
from geomonitor.llm.tokens import default_tokenizer

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, row int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ENGLISH = "the of and to in that it is was for on with as his they be at one have this from or had by".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es".split()


def sentence(rng, words, n):
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "er", "en"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    out = {k: sentence(rng, GERMAN if k % 3 == 0 else ENGLISH, rng.choice([3, 40, 90, 400])) for k in range(60)}
    words = out[1].split()
    out |= {60: out[1], 61: " ".join([*words[:-1], "changed"]), 62: "", 63: None, 64: "*** 12 !", 65: "one two", 66: "One, two.", 67: sentence(rng, ENGLISH, 9000)}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "de" if k % 3 == 0 else "en", None if k == 5 else f"s{k % 4}", len(t or ""), "x", 1) for k, t in texts.items()]
    # A repeated row, two null ids, and one id with two texts.
    rows += [rows[2], (None, "no id here at all", None, "s0", 17, None, None), (None, None, None, None, None, None, None), (7, "another text under a known id", "en", "s1", 30, "x", 1)]
    return prepared(spark).createDataFrame(rows, SCHEMA)


def shingles(text):
    words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r.text) for r in rows]
    links = [sum(i != j and bool(a and b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = similar_documents(docs, bucket_size=3).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.n_links) for r in found), key=key) == sorted(((r.doc_id, n) for r, n in zip(rows, links)), key=key)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(2) == 1 and ids.count(7) == 2 and ids.count(None) == 2 and {62, 63, 65} <= set(ids) and not {60, 66} & set(ids)


def test_fingerprint_bands_find_copies(docs):
    found = {r.node for r in similar_by_fingerprint(docs.where("doc_id in (1, 10, 60, 65, 66)")).collect()}
    assert found == {1, 60, 65, 66}


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.03 * rng.standard_normal((20, 16)), base[:5]])
    rows = [(k, v.tolist(), k % 2 if k < 40 else (k - 40) % 2) for k, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, vectors[0].tolist(), None), (104, [1.0, None], 1), (105, [], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    found = {r.vec_id: r for r in similar_vectors(prepared(spark).createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int"), leaf_size=8).collect()}
    assert [found[k].n_links for k in range(len(rows))] == (near.sum(axis=1) - 1).tolist() and near.sum() > len(rows)
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)


def test_repeated_passages_are_found_in_the_middle_of_text(spark):
    rng = random.Random(5)
    invent = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    passage = invent(90)
    rows = [(k, f"{invent(50)} {passage} {invent(40)}" if k in (3, 8) else invent(200)) for k in range(12)] + [(20, None), (21, "")]
    found = {r.doc_id: r for r in repeated_passages(prepared(spark).createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert set(found) == {3, 8} and (found[3].removed, found[8].removed) == (False, True)
    assert rows[8][1][found[8].start:found[8].end] in passage


def test_short_passages_are_found_whole_inside_other_text(spark):
    rng = random.Random(6)
    invent = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    passages = [invent(51 + k % 10) for k in range(150)]
    rows = [(2 * k + j, f"{invent(30)} {p} {invent(30)}") for k, p in enumerate(passages) for j in (0, 1)]
    found = {r.doc_id: t[r.start:r.end] for r in repeated_passages(prepared(spark).createDataFrame(rows, "doc_id bigint, text string")).collect() for t in [rows[r.doc_id][1]]}
    assert set(found) == set(range(300))
    # A near copy of a paragraph may hold a few words beyond the passage, or lack some.
    assert sum(found[k] == passages[k // 2] for k in found) >= 270 and sum(passages[k // 2] in found[k] for k in found) >= 290


def test_shortest_passages_and_near_copies_of_lines_are_found_whole(spark):
    rng = random.Random(7)
    invent = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    passages = [invent(25 + k % 6) for k in range(100)]
    rows = [(2 * k + j, f"{invent(30)} {p} {invent(30)}") for k, p in enumerate(passages) for j in (0, 1)]
    line = invent(100).split()
    changed = [w if k not in (30, 70) else "changed" for k, w in enumerate(line)]
    rows += [(300 + k, f"{invent(30)}\n{' '.join(t)}\n{invent(30)}") for k, t in enumerate((line, changed))]
    texts = dict(rows)
    found = {r.doc_id: texts[r.doc_id][r.start:r.end] for r in repeated_passages(prepared(spark).createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {2 * k + j: p for k, p in enumerate(passages) for j in (0, 1)} | {300: " ".join(line), 301: " ".join(changed)}


def test_personal_data_by_form_and_context(spark):
    rows = [(k, f"Wörter {k}\nbadge number {'%040x' % (k * 7**40)} end") for k in range(1, 5)]
    rows += [(9, "badge number X-17/b and a.b@c.org_d@e.org, 10.0.0.256 10.0.0.25, +1 (974) 555-3436"), (10, None), (11, ""), (12, "4111 1111-1111 1111 " + "7" * 5000)]
    frame = prepared(spark).createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in find_personal_data(frame).collect()}
    text = rows[4][1]
    assert [(s.kind, text[s.start:s.end]) for s in found[9].base] == [("email", "a.b@c.org"), ("email", "_d@e.org"), ("ip", "10.0.0.25"), ("phone", "+1 (974) 555-3436")]
    assert ("secret", "X-17/b") in [(s.kind, text[s.start:s.end]) for s in found[9].spans]
    assert found[10].base == found[11].spans == found[12].base == []
    masked = {r.doc_id: r.text for r in mask_personal_data(frame).collect()}
    assert masked[9] == "badge number [secret] and [email][email], 10.0.0.256 [ip], [phone]" and masked[10] is None


def test_numbers_with_spaces_teach_contexts(spark):
    # Made-up phone numbers.
    rows = [(k, f"please call me at +1 (974) 555-343{k} today") for k in range(5)] + [(9, "please call me at 555-0199 today")]
    found = {r.doc_id: r.spans for r in find_personal_data(prepared(spark).createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[9]] == [("phone", 18, 26)] and all(len(found[k]) == 1 for k in range(5))


def test_labelled_fields_have_contexts(spark):
    # Made-up keys and numbers.
    rows = [(k, f"badge: {'%040x' % (k * 7**40)} dob: 1990-01-0{k}") for k in range(1, 5)] + [(9, "ssn: 123-45-6789 dob: 1990-01-01 badge: X-17")]
    found = {r.doc_id: r.spans for r in find_personal_data(prepared(spark).createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(s.kind, rows[4][1][s.start:s.end]) for s in found[9]] == [("secret", "X-17")]


def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = sorted((r.doc_id is None, r.doc_id or 0, zlib.crc32(np.array(ids[a:a + 4096], "<u4").tobytes())) for r in docs.collect()
                  for ids in [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]] for a in range(0, len(ids), 4096))
    found = pack_documents(docs, default_tokenizer()).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.ids_crc32) for r in found) == want
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(3)
    for most in (5, 40, 100):
        counts = np.bincount(rng.integers(1, most + 1, 500), minlength=101)
        plan = plan_sequences(counts, 100)
        used = np.zeros(101, np.int64)
        for content, times in plan:
            assert sum(a * n for a, n in content) <= 100
            for a, n in content:
                used[a] += n * times
        assert (used == counts).all()
        length = np.repeat(np.arange(101), counts)
        number = np.concatenate([np.arange(n) for n in counts])
        assert len(set(zip(*seat(seats(plan), length, number)))) == 500
    assert len(plan_sequences(np.bincount([60, 30, 10, 50, 50], minlength=101), 100)) == 2


def test_license_templates(docs):
    automaton = compile_template("under the <<optional>>terms of the<<end>> mit <<any:2>> license")
    hashes = lambda text: np.array([word_hash(w) for w in text.split()], np.uint64)
    accepts = lambda text: automaton.accepts(hashes(text), 0, len(text.split()))
    assert accepts("under the mit license") and accepts("under the terms of the mit x y license")
    assert not accepts("under the terms mit license") and not accepts("under the mit x y z license")
    frame = docs.sparkSession.createDataFrame([(1, "Licensed under CC BY-NC 4.0. All rights\nreserved"), (2, None), (3, "all rights"), (4, "reserved")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in scan_licenses(frame).collect()}
    assert (found[1].phrase_places, found[1].phrase_labels, found[1].notice_labels) == ([2, 7], ["cc-by", "reserved"], ["cc-by-nc"])
    assert all(not found[k].phrase_places for k in (2, 3, 4))


def test_licenses_by_their_whole_wording(spark):
    """Each license with its replaceable parts filled in is found; with one mandatory word changed it is not."""
    filled = {label: re.sub(r"<<any:\d+>>", "somebody", re.sub(r"<<(optional|end)>>", "", text)) for label, text in LICENSE_TEXTS}
    bare = {label: re.sub(r"<<any:\d+>>", "", re.sub(r"<<optional>>.*?<<end>>", "", text, flags=re.DOTALL)) for label, text in LICENSE_TEXTS}
    last = lambda text: text.rstrip()[::-1].split(" ", 1)[1][::-1]  # without the last word
    texts = [(label, f"Copyright 2020 {form[label]} end", True) for form in (filled, bare) for label in filled]
    texts += [(label, f"{last(text)} evil", False) for label, text in filled.items()]
    frame = spark.createDataFrame([(k, text.upper() if k % 2 else text) for k, (_, text, _) in enumerate(texts)] + [(-1, None), (-2, "")], "doc_id bigint, text string")
    found = {r.doc_id: r.license_labels for r in scan_licenses(frame).collect()}
    assert [found[k] for k in range(len(texts))] == [[label] if whole else [] for label, _, whole in texts]
    assert found[-1] == found[-2] == []


def test_language_of_held_out_texts(docs):
    samples = language_samples(docs.where("doc_id % 4 != 2"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs.where("doc_id != 7"), samples).collect()}
    held_out = [k for k in range(2, 60, 4) if k != 7]
    assert sum(found[k] == ("de" if k % 3 == 0 else "en") for k in held_out) >= 0.9 * len(held_out)
    assert found[62] == found[63] == found[64] == "und"
    assert {r.doc_id for r in docs.exceptAll(keep_identified(docs, samples)).collect()} == {62, 63, 64, None}


def test_gradients_and_whole_text_scores():
    counts = np.array([5.0, 3, 2, 0, 1])
    model = RecurrentModel.start(counts, 4, 0)
    for name in ("inputs", "recurrent", "to_class", "to_word"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    words = np.array([[1, 2], [2, 0], [0, 4], [1, 1]])

    def loss():
        state, total = np.zeros((2, 4)), 0.0
        for t in range(3):
            state = model.step(state * (words[t] != 0)[:, None], words[t])[0]
            total -= model.log_probability(state, words[t + 1]).sum() / 6
        return total

    grads, _ = gradients(model, np.zeros((2, 4)), words)
    for parameter, gradient, at in ((model.inputs, grads[0], (2, 9)), (model.recurrent, grads[1], (1, 2)), (model.recurrent, grads[1], (0, 10))):
        before = parameter[at]
        parameter[at] = before + 1e-4
        high = loss()
        parameter[at] = before - 1e-4
        low = loss()
        parameter[at] = before
        assert abs((high - low) / 2e-4 - gradient[at]) < 1e-5
    assert np.isclose(np.exp(model.log_probability(np.zeros((5, 4)), np.arange(5))).sum(), 1)
    text = np.array([1, 2, 1, 4, 0] * 1)
    assert np.allclose(score(model, text, np.array([0, 5]), window=2), score(model, text, np.array([0, 5]), window=5))


def test_training_steps_in_place():
    """Steps taken in place and in pieces equal the plain formula, and leave the gradient ready for the next window."""
    rng = np.random.default_rng(1)
    found, first, second = rng.standard_normal((7, 5)), np.zeros((7, 5)), np.zeros((7, 5))
    expected, mean, square = found.copy(), 0, 0
    for _ in range(3):
        gradient = rng.standard_normal((7, 5))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        expected -= 0.01 * mean / (np.sqrt(square) + 1e-8)
        _adapt(found, gradient, first, second, 0.01, size=8)
        assert not gradient.any()
    assert np.allclose(found, expected)


def test_contexts_are_whole_words(spark):
    """Words that only end alike are different contexts. The keys are made up."""
    tail = "x" * 80
    rows = [(k, f"the badge{tail} {'%040x' % (k * 7**40)}") for k in range(1, 5)] + [(9, f"the room{tail} X-17")]
    found = {r.doc_id: r.spans for r in find_personal_data(prepared(spark).createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[9] == [] and len(found[1]) == 1


def test_trust_spreads_to_the_end(spark):
    """Each context shares its values with the next one, and only the first is known by form."""
    edges = [(f"c{k}", f"v{k + i}", "secret" if k + i < 4 else None) for k in range(0, 24) for i in range(5)]
    edges = prepared(spark).createDataFrame(edges, "context string, value string, kind string").groupBy("context", "value").agg({"kind": "max"}).toDF("context", "value", "kind")
    assert {r.context for r in trusted_patterns(edges).collect()} == {f"c{k}" for k in range(24)}


def test_text_scores(docs, texts):
    found = {r.doc_id: r for r in score_texts(docs.where("doc_id != 7"), docs.where("doc_id < 50 and doc_id != 7")).collect()}
    assert found[63].n_tokens == found[62].n_tokens == 1 and found[67].n_tokens == 9001
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert score_texts(docs.limit(3), docs.limit(0)).count() == 3


def test_model_learns_from_every_text(spark):
    frame = prepared(spark).createDataFrame([(k, f"a{k} b c") for k in range(3000)], "doc_id bigint, text string")
    _, used = fit_model(frame, Vocabulary([]), np.empty(0, np.int64), np.array([3000.0, 9000]))
    assert used == 12000


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(k, "w " * rng.randint(1, 30), "abc"[k % 3] if k % 50 else None) for k in range(3000)] + [(9999, None, "a"), (9999, None, "a")]
    frame = prepared(spark).createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mix_sources(frame).collect()
    sources = {r.source: r for r in found}
    for name, one in sources.items():
        taken = sum(r.taken for r in found if r.source == name)
        assert abs(taken - one.target) <= 30
    assert abs(sum(r.target for r in sources.values()) - sum(r.size for r in found)) < 1e-6 * len(found) or sources[None].target == 3 * sources[None].source_size
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(frame).collect()))
    assert apply_mix(frame).count() == sum(r.copies for r in found)
    # Of a source that gives a part of its documents, long ones are taken more often.
    sampled = [r for r in found if r.source == "a" and r.size]
    share = lambda some: sum(r.copies for r in some) / len(some)
    assert sources["a"].target < sources["a"].source_size
    assert share([r for r in sampled if r.size > 15]) > 1.2 * share([r for r in sampled if r.size <= 15])


def test_pipeline_on_odd_and_empty_tables(spark, docs):
    for frame in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            before, frame = frame, stage(spark, frame, "")
            if name != "pack_sequences":
                assert frame.columns == before.columns
        assert (frame.count() > 0) == (before.count() > 0)


def test_texts_are_hashed_alike_in_any_batch():
    from geomonitor.llm.fingerprints import as_text, fingerprints_of

    one, two = fingerprints_of(["a b c d e f", "x"]), fingerprints_of(["x", "", "a b c d e f"])
    assert as_text(one)[0] == as_text(two)[2] and hashlib.sha256(as_text(one)[0].encode()) and (one[1] == two[0]).all()
