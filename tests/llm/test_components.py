"""Connected components against a plain search."""

import random

import pytest

from funnelscope.llm import components


def expected(pairs):
    least = {n: n for pair in pairs for n in pair}
    while any(least[u] != least[v] for u, v in pairs):
        for u, v in pairs:
            least[u] = least[v] = min(least[u], least[v])
    return {(n, to) for n, to in least.items() if n != to}


@pytest.mark.parametrize("at_once", [1 << 20, 50])
def test_components_match_a_plain_search(table, monkeypatch, at_once):
    monkeypatch.setattr(components, "LINKS", at_once)
    rng = random.Random(4)
    chain = rng.sample(range(1000, 2000), 100)
    pairs = [*zip(chain, chain[1:]), *((rng.randrange(150), rng.randrange(150)) for _ in range(90)), (7, 7), (-3, 5), (5, -3)]
    found = components.components(table(pairs, "u long, v long")).collect()
    assert {tuple(r) for r in found} == expected(pairs) and len(found) == len(set(found))


def test_few_links_are_connected_without_rounds_of_shuffles(table, monkeypatch):
    kept, settled = [], components.settled
    monkeypatch.setattr(components, "settled", lambda df: kept.append(1) or settled(df))
    found = components.components(table([(i, i + 1) for i in range(300)], "u long, v long"))
    assert found.where("component = 0").count() == 300 and len(kept) == 2


def test_no_links_give_no_components(table):
    assert components.components(table([], "u long, v long")).count() == 0
