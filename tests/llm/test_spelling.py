"""Spelling variants against all pairs of words."""

import random
from collections import Counter

import pytest

from funnelscope.llm import spelling


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(words):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 5).items() if c >= 3}
    form, count = {}, {}
    for w in n:
        mates = [v for v in n if near(w, v)]
        best = min(mates, key=lambda v: (-n[v], v), default=None)
        count[w], form[w] = len(mates), best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], count[w], n.get(form[w])) for w in n}


@pytest.fixture()
def words():
    rng = random.Random(7)
    base = ["".join(rng.choices("abcdeé", k=rng.randint(3, 8))) for _ in range(60)] + ["straße", "ÿÿÿÿÿÿ", "x" * 3000]
    out = [None, "", "abcd"] * 4
    for w in base:
        for times in (40, 9, 4, 3, 2):  # made-up misspellings, and misspellings of these
            out += [w] * times
            at = rng.randrange(len(w) + 1)
            w = w[:at] + rng.choice(["", rng.choice("abcdeé")]) + w[at + rng.randint(0, 1):]
    return out


@pytest.mark.parametrize("block", [200_000, 7])
def test_variants_match_all_pairs(table, words, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rows = table([(w, "x", 1) for w in words], "word string, root string, n int")
    got = spelling.spelling_variants(rows).collect()
    want = expected(words)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(root not in (word, form) for word, form, root, *_ in want)


def test_words_are_runs_of_latin_letters(table):
    docs = table([(1, "It's ÀBİc"), (2, None), (3, ""), (3, "1a")], "doc_id long, text string")
    assert sorted((r.doc_id, r.word) for r in spelling.words_of(docs).collect()) == [
        (1, "c"), (1, "it"), (1, "s"), (1, "Àb"), (3, "a")]
    assert spelling.spelling_variants(spelling.words_of(docs.limit(0))).count() == 0
