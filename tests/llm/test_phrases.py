"""Phrase counts and scores against a brute-force version."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from nodeloom.llm import phrases

COLUMNS = "doc_id long, text string, lang string, n long, phrase string"


def made_up_rows() -> list[tuple]:
    """Invented texts in which some words mostly occur together, with nulls and repeated rows."""
    draw = random.Random(5)
    parts = ["new york", "New\tYork city", "ice cream", "ice", "the", "the the", "a", "é", "of the city", ".", ",", "\n", "\r", "\x0b"]
    rows = [(i, " ".join(draw.choice(parts) for _ in range(draw.randint(0, 60))), draw.choice(["en", "fr", None]), 1, "x")
            for i in range(120)]
    return rows + rows[:9] + [(None, None, "en", None, None), (7, "", None, None, None), (8, " \t\n", "de", None, None),
                              (9, "only words here", "de", None, None), (10, "a b. c " * 40_000, "xx", None, None)]


def brute_force(rows: list[tuple], longest: int, least: int, most: int) -> set[tuple]:
    counts = {}
    for _, text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        best = []
        for phrase, a in frequent.items():
            if any(2 * n >= a and any(p[i:i + len(phrase)] == phrase for i in range(len(p))) and len(p) > len(phrase)
                   for p, n in frequent.items()):
                continue
            cuts = [(10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            best.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out |= {(lang, rank, text.decode(), -a, left, right, total, -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(best)[:most], 1)}
    return out


@pytest.mark.parametrize(("longest", "held"), [(3, 4_000_000), (3, 50), (2, 50), (4, 50)])
def test_phrases_match_brute_force(spark, monkeypatch, longest, held):
    monkeypatch.setattr(phrases, "HELD_WINDOWS", held)
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = [tuple(r) for r in phrases.collocations(frame, longest, 10, 12).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, longest, 10, 12)


def test_no_phrases_without_text(spark):
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9 * 10**14
    rows = [("en", [1], big), ("en", [2], big + 1), ("en", [1, 2], big - 1)]
    counts = spark.createDataFrame(rows, "lang string, phrase array<long>, n long")
    assert phrases.weakest_cuts(counts, 10).first().score == 10**6 * (big - 1) ** 2 // (big * (big + 1))


def test_counting_windows_takes_little_memory():
    n = 200_000
    words = np.random.default_rng(3).integers(1, 2**63, n, dtype=np.uint64)
    tracemalloc.start()
    try:
        langs, windows, counts = phrases._count_windows(np.zeros(n, np.int64), words, np.arange(n) // 9, 3)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(langs) == len(windows[2]) == counts.sum() == n
    assert most < 100 * n
