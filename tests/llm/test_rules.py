import random
import re
from collections import Counter

import numpy as np
from trackdensity.llm.rules import counts, judge_quality, trust


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    inside = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_match_plain_version(prose):
    odd = [None, "", " \n\n", "é|ü", "a " * 7, "a " * 8, "a " * 9, "x\n\nx\n x\nx", "  \x1c b\x0bc", prose[1] + "\n" + prose[1],
           " ".join(prose[2].split()[:20]) + " # " + " ".join(prose[2].split()[5:18])]
    for text in [*odd, *prose.values()]:
        assert counts(text.encode() if text is not None else None)[:5] == plain_counts(text), text


def test_keeps_prose_and_rejects_junk(documents, prose):
    clean = {k: t for k, t in prose.items() if len(t.split()) >= 30}
    junk = {100 + k: t.upper().replace(" ", "!! ") for k, t in list(clean.items())[:4]}
    junk |= {110 + k: t.replace(" ", "### ") for k, t in list(clean.items())[4:8]}
    short = {200: None, 201: "", 202: "too few words", 203: "all the same words " * 30}
    found = {r["doc_id"]: r for r in judge_quality(documents({**clean, **junk, **short})).collect()}
    assert all(found[k]["kept"] for k in clean) and not any(found[k]["kept"] for k in [*junk, *short])
    assert all(found[k]["base_failed"] for k in short) and not any(found[k]["base_failed"] for k in [*clean, *junk])
    assert judge_quality(documents([])).count() == 0


def test_few_distinct_words_count_against_a_text_of_any_length(documents, prose):
    draw = random.Random(2)
    words = sorted({w for t in prose.values() for w in t.split()})
    shuffled = {300 + k: " ".join(draw.choices(words[:100], k=n)) for k, n in enumerate([1500, 1999, 2000, 2500, 9000])}
    varied = {400 + k: " ".join(draw.choices(words, k=n)) for k, n in enumerate([1500, 2500, 9000])}
    found = {r["doc_id"]: r for r in judge_quality(documents({**prose, **shuffled, **varied})).collect()}
    assert not any(found[k]["base_failed"] or found[k]["kept"] for k in shuffled)
    assert all(found[k]["kept"] for k in [*prose, *varied])


def test_trust_equals_a_plain_estimate_per_document():
    draw = random.Random(8)
    votes = [[draw.choices([1, 0, -1], (8, 1, 1 + 6 * (k % 9 == 0)))[0] for _ in range(4)] for k in range(500)]
    patterns = sorted(set(map(tuple, votes)))
    found = dict(zip(patterns, trust(np.array(patterns), np.array([votes.count(list(p)) for p in patterns], float), rounds=20)))
    good = [0.1 if -1 in v else 0.9 for v in votes]
    for _ in range(20):
        belief = []
        for share in (good, [1 - g for g in good]):
            expected = 0.05 if share is good else 0.5
            against = [(sum(s for s, v in zip(share, votes) if v[r] < 0) + expected * 5.1)
                       / (sum(s for s, v in zip(share, votes) if v[r]) + 5.1) for r in range(4)]
            belief.append([(sum(share) + 1) / 502 * float(np.prod([1 if not x else a if x < 0 else 1 - a for x, a in zip(v, against)]))
                           for v in votes])
        good = [a / (a + b) for a, b in zip(*belief)]
    assert all(abs(found[tuple(v)] - g) < 1e-9 for v, g in zip(votes, good))


def test_a_rule_that_often_stands_alone_is_outvoted():
    patterns = np.array([[1, 1, 1, 1], [-1, 1, 1, 1], [1, -1, -1, 1], [-1, -1, -1, 1]])
    good = trust(patterns, np.array([700.0, 200.0, 60.0, 40.0]))
    assert good[0] > 0.99 and good[1] > 0.9 and good[2] < 0.1 and good[3] < 0.1
