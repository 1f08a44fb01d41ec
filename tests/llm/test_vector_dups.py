"""Near-duplicate vectors against all pairs."""

import math

import numpy as np
import pytest

from funnelscope.llm import vector_dups

VECTOR = "vec_id long, embedding array<float>, label int"


def expected(rows, least=0.93):
    """n_links and component of every row, by comparing all pairs."""
    good = lambda v: v is not None and len(v) > 0 and all(p is not None and math.isfinite(p) for p in v) and any(v)
    links, group = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    taking = [r for r in rows if r[2] is not None and good(r[1])]
    for label, size in {(r[2], len(r[1])) for r in taking}:
        own = [r for r in taking if (r[2], len(r[1])) == (label, size)]
        x = np.array([r[1] for r in own], "float32").astype("float64")
        x /= np.sqrt((x * x).sum(1))[:, None]
        for a, b in zip(*np.nonzero(np.triu(x @ x.T >= least, 1))):
            i, j = own[a][0], own[b][0]
            links[i] += 1
            links[j] += 1
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {i: (links[i], group[i]) for i in links}


def around(rng, centre, n, spread):
    return (centre + spread * rng.standard_normal((n, len(centre)))).tolist()


@pytest.fixture()
def rows():
    rng = np.random.default_rng(4)
    vectors = [(v, int(label)) for v, label in zip(rng.standard_normal((300, 24)).tolist(), rng.integers(0, 3, 300))]
    for _ in range(12):  # loose groups, in which some pairs are linked and some are not
        vectors += [(v, 1) for v in around(rng, rng.standard_normal(24), 12, 0.3)]
    one = rng.standard_normal(24)
    vectors += [(v, 2) for v in around(rng, one, 150, 0.1)]  # a large group of near copies
    vectors += [(one.tolist(), label) for label in [2] * 40 + [1, None]]  # exact copies, some under other labels
    vectors += [((one * 1e-3).tolist(), 2), ((-one).tolist(), 2), (one[:5].tolist(), 2), ([3.0], 2), ([4.0], 2)]
    vectors += [(None, 1), ([], 1), ([0.0] * 24, 1), ([0.0] * 24, 1), ([None] + [1.0] * 23, 1),
                ([math.nan] + [1.0] * 23, 1), ([math.inf] + [1.0] * 23, 1)]
    return [(1000 - i, v, label) for i, (v, label) in enumerate(vectors)]


@pytest.mark.parametrize("block", [8192, 60])
def test_links_and_groups_match_all_pairs(table, rows, monkeypatch, block):
    monkeypatch.setattr(vector_dups, "BLOCK", block)
    monkeypatch.setattr(vector_dups, "WANTED", 8)
    docs = table([(*r, "extra", 1) for r in rows], VECTOR + ", id string, part int")
    got = {r.vec_id: r for r in vector_dups.near_duplicate_vectors(docs).collect()}
    want = expected(rows)
    assert len(got) == len(rows)
    # The filters may miss a pair; here they find all.
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_repeated_rows_count_as_copies_and_an_empty_table_gives_none(table):
    got = vector_dups.near_duplicate_vectors(table([(7, [1.0, 0.0], 1)] * 3 + [(8, [0.0, 1.0], 1)], VECTOR)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(7, 2, 7)] * 3 + [(8, 0, 8)]
    assert vector_dups.near_duplicate_vectors(table([], VECTOR)).count() == 0


def test_few_pairs_at_the_threshold_are_missed():
    rng = np.random.default_rng(5)
    a, z = rng.standard_normal((2, 2000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    z -= (z * a).sum(1)[:, None] * a
    b = 0.93 * a + math.sqrt(1 - 0.93**2) * z / np.linalg.norm(z, axis=1)[:, None]
    for words in (vector_dups.FEWEST, 30, 100):
        pairs = [set(zip(*(c.tolist() for c in vector_dups.Caps(64, words).listed(x)))) for x in (a, b)]
        assert len({row for row, _ in pairs[0] & pairs[1]}) >= 0.995 * len(a)
