"""Language-model scores: the word baseline by hand, a trie that adds up to one, and better predictions than the baseline."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tillpark.llm.lm_scoring import RUN_MASK, group_telling, lm_scoring, logs_without_own, score_documents, trie_levels, trie_logs
from tillpark.llm.words import hash_words, text_bytes


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def check_baseline(rows, got):
    counts = Counter(t for _, text, held in rows if not held for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for doc_id, text, held in rows:
        mine = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in mine)
        want.append((str(doc_id), held, len(mine), sum(counts[t] > 0 for t in mine), total, round(base, 6)))
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)


def test_baseline_and_odd_rows(spark):
    rows = [(1, "The cat sat on THE mat", False), (2, "the dog É é", True), (3, None, True), (4, "", False), (None, "cat cat", False),
            (5, "same row twice over", True), (5, "same row twice over", True), (6, "la " * 3000, False), (7, "zzz\x0bqqq zzz", True)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, held_out boolean, n int, run string")
    for frequent in (3, 1000):
        got = score_documents(docs.repartition(4), frequent=frequent).collect()
        check_baseline(rows, got)
        assert all(r.score < 0 for r in got)
    assert score_documents(docs.where("held_out")).count() == 5
    assert score_documents(docs.limit(0)).collect() == []


def test_trie_adds_up():
    rng = np.random.default_rng(0)
    codes = np.unique(rng.integers(0, 256 * 32**2, 3000))
    chances = 10.0 ** trie_logs(codes, rng.integers(1, 50, len(codes)).astype(float), 2).reshape(-1, 256)
    assert np.allclose(chances.sum(1), 1, atol=1e-3) and chances.min() > 0


def test_own_bytes_leave_the_trie():
    rng = np.random.default_rng(1)
    others, own = rng.integers(0, 256 * 32**2, 3000), rng.integers(0, 256 * 32**2, 40)
    both = np.concatenate([others, own])
    levels, _ = trie_levels(both, np.ones(len(both)), 2)
    got = logs_without_own(levels, own, np.zeros(len(own), np.int64), np.ones(len(own)))
    assert np.allclose(got, trie_logs(others, np.ones(len(others)), 2)[own], atol=0.05)


def test_training_documents_are_scored_by_what_others_say(spark):
    # Made-up prose, and made-up junk of the same length that stands in one training document alone.
    rng = random.Random(2)
    said = (
        "the river ran past old mills and quiet fields while people walked home along its green banks before night fell over "
        "every roof in town then lamps were lit one by until children slept under warm blankets near open windows"
    ).split()
    prose = [" ".join(rng.choice(said) for _ in range(60)) for _ in range(40)]
    junk = " ".join("".join(rng.choice("qxzjvkw") for _ in range(5)) for _ in range(60))
    for frequent in (5, 1000):
        trained, unseen = (
            {r.doc_id: r.score for r in score_documents(spark.createDataFrame(
                [*((i, text, False) for i, text in enumerate(prose)), (40, junk, held)], "doc_id long, text string, held_out boolean"
            ), frequent=frequent).collect()}
            for held in (False, True)
        )
        assert trained[40] < 3 * min(trained[i] for i in range(40))
        assert abs(trained[40] / unseen[40] - 1) < 0.05


def plain_runs(text):
    """The text's words and end mark (None), cut after words whose hash ends in zeros."""
    runs, hashes = [[]], hash_words(*text_bytes(pa.array([text])), lower=True).hashes
    for word, code in zip(tokens(text), [*hashes.tolist(), 1]):
        runs[-1].append(word)
        if code & RUN_MASK == 0:
            runs.append([])
    return [tuple(run) for run in runs]


def plain_trie(words):
    """Chance of a byte after the five bytes before it, from dictionaries of counts."""
    seen = [Counter((c[i - 5 : i], c[i]) for w in words for c in [plain_context(w)] for i in range(5, len(c)))]
    for _ in range(5):
        seen.append(Counter((context[1:], byte) for context, byte in seen[-1]))

    def chance(context, byte, skip=0):
        if skip > 5:
            return 1 / 256
        here = {b: n for (c, b), n in seen[skip].items() if c == context}
        units = sum(here.values()) + len(here)
        if byte in here:
            return here[byte] / units
        lower = chance(context[1:], byte, skip + 1)
        return lower * len(here) / units / (1 - sum(chance(context[1:], b, skip + 1) for b in here)) if here else lower

    return chance


def plain_context(word):
    return b"   \0 " + (word or "").encode() + b" "


def test_every_word_is_spelled_in_the_trie(spark):
    # Made-up prose in one kind of words; the unseen texts hold known words, new ones and a passage of a known text.
    rng = random.Random(4)
    said = "the mill and the river and the old green field by the roof where people walk home at night".split()
    known = ["the and " + " ".join(rng.choice(said) for _ in range(50)) for _ in range(12)]
    unseen = ["the and " + " ".join(rng.choice(said) for _ in range(30)) for _ in range(4)] + ["the milling Rivers \u00e9t\u00e9 and qqq", known[3] + " then", ""]
    rows = [(i, text, i >= len(known)) for i, text in enumerate(known + unseen)]
    got = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}

    chance = plain_trie([w for text in known for w in tokens(text)])
    runs = Counter(run for text in known for run in plain_runs(text))
    share = runs.total() + len(runs)
    spell = lambda c: sum(math.log10(chance(c[i - 5 : i], c[i])) for i in range(5, len(c)))
    for doc_id, text, held in rows:
        if held:
            want = sum(
                math.log10(runs[run] / share) if runs[run] else math.log10(len(runs) / share) + sum(spell(plain_context(w)) for w in run)
                for run in plain_runs(text)
            )
            assert math.isclose(got[doc_id], want, rel_tol=1e-4)


def test_beats_single_words_on_unseen_documents(spark, data_dir):
    got = [r for r in lm_scoring(spark, f"{data_dir}/sf0.01").collect()]
    held = [r for r in got if r.held_out]
    assert len(got) == 1000 and 120 < len(held) < 280
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.2


def test_telling_words_group_by_shared_documents():
    # the, le, of, la: 100 English and 50 French documents, five of them mixed.
    together = np.array([[100, 5, 90, 4], [5, 50, 5, 48], [90, 5, 92, 4], [4, 48, 4, 49]])
    assert group_telling(together).tolist() == [0, 1, 0, 1]
    assert group_telling(np.zeros((0, 0))).tolist() == []
