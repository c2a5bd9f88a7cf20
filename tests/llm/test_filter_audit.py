"""The filter audit against filters applied one by one. All texts are made up."""

import random
import re
from itertools import permutations

from tidemark.llm import filter_audit


def fails(name, row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
        "E": any((x[1] or "") == text and x[0] is not None and row[0] is not None and x[0] < row[0] or
                 (x[1] or "") == text and x[0] is None and row[0] is not None for x in rows),
    }[name]


def brute_force(rows, good, toxic):
    result = set()
    judged = [(r, {x for x in "ABCDE" if fails(x, r, rows)}) for r in rows]
    for part in {r[2] or "" for r in rows}:
        mine = [(r, f) for r, f in judged if (r[2] or "") == part]
        shapley, found = dict.fromkeys("ABCDE", 0), []
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, x in enumerate(order, 1):
                here = [r for r, f in left if x in f]
                left = [(r, f) for r, f in left if x not in f]
                failing = [f for _, f in mine if x in f]
                shapley[x] += len(here)
                found.append((x, part, order, step, len(left), len(here), len(failing) - len(here), sum(f == {x} for f in failing),
                              sum(r[0] in good for r in here), sum(r[0] in toxic for r in here)))
        result |= {(*f[1:], shapley[f[0]]) for f in found}
    return result


def test_audit_equals_filters_applied_in_order(frame):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " ", "\n", "a", "\x0bA\x85b ", "one two", "é" * 60 + "A"]
    for _ in range(40):
        text = " ".join(rng.choices(words[:rng.choice([50, 400])], k=rng.choice([150, 199, 200, 201, 300])))
        texts.append(rng.choice(["", " ", "\t"]) + text + rng.choice(["", "", "$", " ", " AAAA AAAA BBBB CCCC DDDD EEEE"]))
    rows = [(k, rng.choice(texts), rng.choice(["a", "b", None, ""]), 7) for k in range(90)]
    rows += [rows[0], rows[5], (None, texts[9], "a", 1), (None, texts[9], "b", 1)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 90, 2)] + [(None, 1, 1), (4, 1, 0)]
    good, toxic = {x[0] for x in labels if x[1] == 1} - {None}, {x[0] for x in labels if x[2] == 1} - {None}
    # Extra columns may have any name.
    docs = frame(rows, "doc_id long, text string, source string, quality int").withColumnRenamed("quality", "failed")
    found = filter_audit.audit(docs, frame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == 600 * 3
    assert {tuple(r) for r in found} == brute_force(rows, good, toxic)


def test_audit_of_nothing(frame):
    docs = frame([], "doc_id long, text string, source string")
    assert filter_audit.audit(docs, frame([], "doc_id long, quality int, toxic int")).count() == 0
