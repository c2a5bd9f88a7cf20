"""Runs of words against a search through all periods. All texts are made up."""

import random
import re

import numpy as np

from tidemark.llm import word_runs


def stretches(words):
    """All maximal stretches of four periods and six words, by comparing each word with the one a period before."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        for i in range(period, n + 1):
            if i == n or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def sample(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices("a b c".split(), k=rng.choice([1, 1, 2, 3, 5, 17]))
        words += unit * rng.randint(1, 7) + unit[:rng.randint(0, len(unit))]
        words += rng.choices("a b c d e".split(), k=rng.randint(0, 5))
    return words


def test_common_prefixes():
    rng = np.random.default_rng(2)
    for n, top in ((1, 1), (6, 1), (40, 2), (300, 2), (300, 1)):
        ids = np.append(rng.integers(0, top, n), top)
        a, b = (x.ravel() for x in np.meshgrid(np.arange(n + 1), np.arange(n + 1)))
        a, b = a[a != b], b[a != b]
        expected = [next(k for k in range(n + 1) if max(i, j) + k == n + 1 or ids[i + k] != ids[j + k]) for i, j in zip(a, b)]
        assert word_runs.CommonPrefixes(ids)(a, b).tolist() == expected


def test_runs_equal_a_search_through_all_periods(frame):
    rng = random.Random(8)
    texts = [" ".join(sample(rng)) for _ in range(400)]
    texts += [None, "", " \n", "a " * 5, "a " * 6, "\x0ba\ta\ra  a a\na ", "é 😀 x " * 9, "a b " * 3000, " ".join(map(str, range(700))) + " x" * 9]
    long = [f"w{rng.randint(0, 5000)}" for _ in range(3000)]
    texts += [" ".join(long * 4), " ".join(long * 4 + long[:77]), " ".join(long * 3)]
    docs = frame([(k, x, "n") for k, x in enumerate(texts)] + [(None, "b " * 8, "n"), (4, "b " * 8, "n")], "doc_id int, text string, runs string")
    found = word_runs.collapse_runs(docs).collect()
    assert len(found) == len(texts) + 2
    for r in found[:len(texts)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        if len(words) > 8000:  # too long for the slow search
            assert [tuple(x) for x in r["runs"]] == ([(0, len(words), 3000)] if len(words) >= 12000 else [])
        else:
            assert [tuple(x) for x in r["runs"]] == stretches(words)
        assert (r["n_words"], r["collapsed"]) == (len(words), collapsed(words, [tuple(x) for x in r["runs"]]))
    assert [(r["doc_id"], r["collapsed"]) for r in found[-2:]] == [(None, "b"), (4, "b")]
    assert word_runs.collapse_runs(frame([], "doc_id long, text string")).count() == 0
