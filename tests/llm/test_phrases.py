"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from funnelscope.llm import phrases

DOC = "doc_id long, text string, lang string"


def expected(docs, least, top):
    f, n = Counter(), Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i: i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: c for p, c in f.items() if len(p) > 2 and c >= least}
    inside = {(lang, *longer[i: i + k]) for (lang, *longer), c in found.items() for k in range(2, len(longer))
              for i in range(len(longer) - k + 1) if found[(lang, *longer[i: i + k])] == c}
    rows = []
    for (lang, *words), a in found.items():
        if (lang, *words) not in inside:
            cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])], k) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for x, y, k in cuts)
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right, n[lang]))
    out = set()
    for lang in n:
        for rank, (_, score, a, phrase, left, right, total) in enumerate(sorted(r for r in rows if r[0] == lang)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_match_a_plain_count(table, top):
    rng = random.Random(6)
    common = "the of And to in é\xa0x a\x1cb 日本 is".split(" ")
    fixed = ["once upon a time there", "New  York", "as\twell as", "the the the the the the the"]
    docs = [(0, None, "en"), (1, "", None), (2, " .!\t\n", "en"), (3, "word " * 5000, "de")]
    for i in range(400):
        words = [rng.choice(common if rng.random() < 0.8 else fixed) + rng.choice([" "] * 6 + [", ", ".\r\n", "  ", ";"])
                 for _ in range(rng.randint(0, 60))]
        docs.append((i + 4, "".join(words), rng.choice(["en", "en", "fr", None, ""])))
    docs += [docs[50]] * 3
    got = phrases.collocations(table([(*d, "x", 1) for d in docs], DOC + ", phrase string, n int"), 40, top).collect()
    assert len(got) > 10 and {tuple(r) for r in got} == expected(docs, 40, top) and len(got) == len(set(got))


def test_products_beyond_64_bits_stay_exact(table, monkeypatch):
    many = 10**13
    counts = table([("en", 1, "a", many), ("en", 1, "b", many + 1), ("en", 2, "a b", many - 7)],
                   "lang string, words int, phrase string, f long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda docs, least: (counts, table([("en", 3 * 10**14)], "lang string, n long")))
    assert phrases.collocations(None).first().score == 1000 * (many - 7) * 3 * 10**14 // (many * (many + 1))


def test_an_empty_table_has_no_collocations(table):
    assert phrases.collocations(table([], DOC)).count() == 0


def test_texts_without_words_have_no_collocations(table):
    assert phrases.collocations(table([(1, None, "en"), (2, " .\t", None)], DOC), 1).count() == 0


def test_the_words_of_a_phrase_are_sent_from_few_texts(table, monkeypatch):
    sent, spelled = [], phrases._spelled
    monkeypatch.setattr(phrases, "_spelled", lambda *args: sent.append(spelled(*args)) or sent[-1])
    docs = table([(i, f"once upon a time there was number {i}", "en") for i in range(640)], DOC).repartition(32, "doc_id")
    counts, _ = phrases.frequent_phrases(docs, 640)
    found = {(r.phrase, r.f) for r in counts.collect()}
    assert len(found) == 7 + 6 + 5 + 4 + 3 and {f for _, f in found} == {640}
    assert sent[0].count() < 8 * len(found)  # each task holds every phrase
