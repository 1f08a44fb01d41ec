"""Shards, duplicates, leaks, personal data and pieces over small made-up documents."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from funnelscope.llm import decontamination, near_dups, pieces, pii, sharding

DOC = "doc_id long, text string"


def words(rng, n):
    return [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.randint(0, 999)}" for _ in range(n)]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_shards_hold_near_equal_bytes(table):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, rng.randint(1, 60))), rng.choice(["en", "de", None]), "hot" if i % 3 else f"s{i % 7}")
            for i in range(2000)]
    rows += [(2000, None, None, None), (2001, "", "en", "hot"), (2002, "same", "en", "hot"), (2002, "same", "en", "hot")]
    got = sharding.kd_shards(table(rows), shards=6).collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        sizes.setdefault(r.shard, []).append(r)
    assert set(sizes) == set(range(6))
    totals = [sum(r["size"] for r in g) for g in sizes.values()]
    assert max(totals) - min(totals) < 0.03 * max(totals)
    assert all(sorted(r.slot for r in g) == list(range(len(g))) for g in sizes.values())
    assert sharding.kd_shards(table([]), shards=4).count() == 0


def least_connected(sets):
    """The least text that links of at least 85 % lead to, by comparing all pairs."""
    parent = list(range(len(sets)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [root(i) for i in range(len(sets))]


def test_near_duplicates_match_all_pairs(table):
    rng = random.Random(2)
    texts = [None, "", " \n", "two words", "Two  words", "x " * 3000]
    for _ in range(12):  # copies with edits, some of which are copied again
        group = [words(rng, 90)]
        for _ in range(14):
            copy = list(rng.choice(group))
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            group.append(copy)
        texts += [" ".join(w) for w in group]
    # Five texts are alike by a long shared body only; those around them add more to it and are too far away.
    body = words(rng, 864)
    for n in [90] * 8 + [70] * 5:
        own = body + words(rng, n)
        texts += [" ".join(own + words(rng, 1)) for _ in range(20 if n == 90 else 1)]
    sets = [shingles(t) for t in texts]
    roots = least_connected(sets)
    docs = table([(i, t, "extra") for i, t in enumerate(texts)], DOC + ", component_id string")
    got = {r.doc_id: r for r in near_dups.near_duplicates(docs, 85).collect()}
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(roots))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (r.component_id == i) for i, r in got.items())
    assert near_dups.near_duplicates(table([], DOC), 85).count() == 0


@pytest.mark.parametrize("volume", [1 << 21, 30_000])
def test_large_group_of_texts_just_too_far_apart(table, monkeypatch, volume):
    monkeypatch.setattr(near_dups, "VOLUME", volume)  # the smaller one splits the group into parts
    rng = random.Random(5)
    base = words(rng, 150)
    texts = []
    for _ in range(200):
        copy = list(base)
        for at in rng.sample(range(150), rng.randint(1, 4)):
            copy[at] = words(rng, 1)[0]
        texts.append(" ".join(copy))
    roots = least_connected([shingles(t) for t in texts])
    assert 20 < len(set(roots)) < 180
    got = near_dups.near_duplicates(table(list(enumerate(texts)), DOC), 85).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(roots))


def test_contained_items_match_exact_containment(table):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([3, 5, 6, 12, 30, 31, 32, 80])] + [(98, None), (99, "")]
    docs = [(0, None), (1, ""), (2, items[0][1])]
    for i in range(60):
        own = items[rng.randrange(8)][1].split()
        for _ in range(rng.randint(0, 2)):
            own[rng.randrange(len(own))] = "changed"
        docs.append((i + 3, " ".join(words(rng, rng.randint(0, 400)) + own + words(rng, 50))))
    want = {(d, i) for d, t in docs for i, x in items
            if shingles(x) and len(shingles(t) & shingles(x)) >= 0.8 * len(shingles(x)) - 1e-9}
    benchmark = table(items, "item_id long, text string")
    got = decontamination.contained_items(table(docs, DOC), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert decontamination.contained_items(table([], DOC), benchmark).count() == 0
    assert decontamination.contained_items(table(docs, DOC), benchmark.limit(0)).count() == 0


def test_private_data_spans_and_redaction(table):
    # Made-up addresses, numbers and secrets.
    texts = ["né a.b@mail.example.com, 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8", "+1 (555) 010-9999 and 4111 1111 1111 1111",
             "password=9f8e7d6c5b4a39281f ok", "4111 1111 1111 1112", None, "", "a" * 50_000 + "@", "x_@b.c_d@e.f"]
    rows = {r.doc_id: r for r in pii.with_private_spans(table(list(enumerate(texts)), DOC)).collect()}
    found = lambda i: [(s.kind, texts[i][s.start:s.end]) for s in rows[i].base_spans]
    assert found(0) == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found(1) == [("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111")]
    assert found(7) == [("email", "x_@b.c"), ("email", "_d@e.f")]
    assert all(rows[i].base_spans == [] for i in (2, 3, 4, 5, 6))
    clean = {r.doc_id: r for r in pii.redact(table([(i, t, "kept") for i, t in enumerate(texts)], DOC + ", spans string")).collect()}
    assert clean[1].text == "<PHONE> and <CARD>" and clean[4].text is None and clean[1].spans == "kept"
    assert pii.with_private_spans(table([], DOC)).count() == 0


@pytest.fixture()
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_spell_the_text_again(table, model):
    texts = ["Hello  world\nfoo", " a", "", None, "ciónrr señor, 日本①🙂\t!", "=" * 700, "no" * 300, "a b " * 2000]
    back = {r.doc_id: r for r in pieces.decode(pieces.encode(table(list(enumerate(texts)), DOC), model), model).collect()}
    assert [back[i].text for i in range(len(texts))] == texts
    assert pieces.encode(table([], DOC), model).count() == 0


def test_no_piece_is_lost_to_spaces_or_length(table, model):
    few = pieces.read_pieces(model)
    ids = {p: i for i, p, _, byte in few if byte < 0}
    scores = {p: s for _, p, s, byte in few if byte < 0}
    long = "thereof" * 80
    got = {r.doc_id: r.ids for r in pieces.encode(table([(0, "a" + " " * 16), (1, long), (2, "x\0 y\1   z")], DOC), model).collect()}
    assert got[0] == [ids["▁a"], ids["▁" * 16]]
    best = [0.0]
    for end in range(1, len(long) + 2):
        best.append(max(best[at] + scores[("▁" + long)[at:end]] for at in range(end) if ("▁" + long)[at:end] in scores))
    names = {i: s for i, _, s, _ in few}
    assert abs(sum(names[i] for i in got[1]) - best[-1]) < 1e-6
    one = pieces.best_paths(table([("▁" + long[:200],), ("▁▁①🙂b",)], "part string"), few).collect()
    args = {p: (i, s) for i, p, s, byte in few if byte < 0}, max(map(len, ids)), min(i for i, _, _, byte in few if byte == 0)
    assert all(r.ids == pieces.best_path(r.part, *args) for r in one)


def test_a_part_is_searched_no_further_than_pieces_begin():
    looked = []

    class Known(dict):
        def get(self, piece):
            looked.append(piece)
            return super().get(piece)

    few = {"a": (0, -1.0), "b": (1, -2.0), "ab": (2, -2.5), "a" * 16: (3, -9.0)}
    known = Known(pieces.scores_of_starts(few))
    assert pieces.best_path("ab" * 50, few, 16, 100, known) == [2] * 50
    assert len(looked) < 300  # and not 16 for each place


def test_paths_have_the_best_total_score(table):
    few = [(i, p, s, -1) for i, (p, s) in enumerate(
        [("a", -3.0), ("b", -3.5), ("ab", -5.0), ("ba", -4.0), ("aba", -9.0), ("bab", -6.0)])]
    few += [(100 + b, "", 0.0, b) for b in range(256)]
    scores = {p: s for _, p, s, byte in few if byte < 0}

    def best(text):
        return max((scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores),
                   default=0.0 if not text else float("-inf"))

    texts = ["".join(random.Random(i).choices("ab", k=i % 9 + 1)) for i in range(30)]
    names = {i: p for i, p, _, _ in few}
    for r in pieces.best_paths(table([(t,) for t in set(texts)], "part string"), few).collect():
        assert "".join(names[i] for i in r.ids) == r.part
        assert sum(scores[names[i]] for i in r.ids) == best(r.part)
