"""Fingerprints and their groups against a brute-force version."""

import random

import numpy as np
import pytest
import xxhash

from nodeloom.llm import simhash

COLUMNS = "doc_id long, text string, bits string, component_id long"


def slow_fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items: dict[int, int], most: int) -> dict[int, int]:
    """The smallest id that links lead to, by comparing all pairs."""
    group = {i: i for i in items}
    for a in items:
        for b in items:
            if a < b and (items[a] ^ items[b]).bit_count() <= most and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 40)
    draw = random.Random(6)
    text = lambda n: " ".join(draw.choice(["Ab", "cd", "é", "x", "yz", "k"]) + str(draw.randint(0, 99)) for _ in range(n))
    texts = [text(draw.randint(1, 120)) for _ in range(40)]
    long = text(500)
    texts += [long.replace(" ", "  ", 3), *[long + f"\n{i}" for i in range(20)], None, "", " \t", "one", "One", "two words", texts[3]]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    prints = {i: slow_fingerprint(t, 4) for i, t in enumerate(texts)}
    found = simhash.similar_groups(spark.createDataFrame(rows, COLUMNS).repartition(3), 4).collect()
    group = components(prints, 4)
    assert sorted(map(tuple, found)) == [(i, f"{prints[i]:016x}", group[i]) for i in range(len(texts))]
    odd = spark.createDataFrame(rows[:9] + rows[:5] + [(None, "no id", None, None), (None, None, None, None)], COLUMNS)
    assert simhash.similar_groups(odd, 4).count() == 16
    assert simhash.similar_groups(odd.limit(0), 4).count() == 0


@pytest.mark.parametrize(("most", "cell"), [(4, 20_000), (4, 16), (2, 20_000), (6, 20_000)])
def test_no_link_is_lost(spark, monkeypatch, most, cell):
    """Clusters around random fingerprints, with up to ``most`` + 2 bits flipped, split over cells too."""
    monkeypatch.setattr(simhash, "CELL", cell)
    draw = random.Random(most)
    prints = {0}
    for centre in [draw.getrandbits(64) for _ in range(12)] + [0]:
        for _ in range(40):
            flips = draw.sample(range(64), draw.randint(0, most + 2))
            prints.add(centre ^ sum(1 << b for b in flips))
    prints = dict(enumerate(sorted(prints)))
    signed = {i: int(np.array([p], np.uint64).view(np.int64)[0]) for i, p in prints.items()}
    links = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in signed.values()], "bits long"), most).collect()
    number = {p: i for i, p in signed.items()}
    assert all((prints[number[r.a]] ^ prints[number[r.b]]).bit_count() <= most for r in links)
    group = {i: i for i in prints}
    for low, high in [sorted((number[r.a], number[r.b])) for r in links]:
        a, b = sorted((group[low], group[high]))
        group = {i: a if g == b else g for i, g in group.items()}
    assert group == components(prints, most)
