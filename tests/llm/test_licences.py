from collections import defaultdict

from trackdensity.llm.licences import notice_bigrams, notice_words, scan_licences, templates


def plain_scan(text, least=0.8):
    """Every window of every template, without short cuts."""
    placed = [(w, n) for n, line in enumerate((text or "").split("\n")) for w in notice_words(line)]
    pairs = [f"{a[0]} {b[0]}" for a, b in zip(placed, placed[1:])]
    claims, passages = defaultdict(list), defaultdict(list)
    for k, (name, known) in enumerate((n, t) for n, texts in sorted(templates().items()) for t in texts):
        own, length, scores = set(notice_bigrams(known)), len(notice_words(known)), {}
        for start in (i for i, p in enumerate(pairs) if p in own):
            window = set(pairs[start:start + length - 1])
            dice = 2 * len(window & own) / (len(window) + len(own))
            if dice >= least:
                scores[start] = (len(window & own), dice, -start)
        peaks = [a for a in scores if all(scores[a] >= scores[b] for b in scores if abs(a - b) <= length / 2)]
        for i, pair in enumerate(pairs):
            if pair in own and (before := [a for a in peaks if a <= i]) and i < before[-1] + length - 1:
                shared, dice, back = scores[before[-1]]
                claims[i].append((shared, dice, -k, back))
                passages[shared, dice, -k, back].append((i, placed[before[-1]][1], name))
    return sorted((found[0][1], found[0][2], round(rank[1], 9)) for rank, found in passages.items()
                  if sum(max(claims[i]) == rank for i, *_ in found) >= len(found) / 2)


def test_finds_notices_as_brute_force_does(documents, prose):
    lines = ["Released under the MIT License.", "  released UNDER the mit   license", "Licensed under CC BY-NC 4.0!",
             "Licensed under the Apache License, Version 2.0, see file.", "licence", "", prose[1]]
    by = "This work is licensed under a Creative Commons\nAttribution 4.0 International License. "
    texts = {1: "\n".join(lines), 2: None, 3: "", 4: "GNU General Public License", 5: by * 3, 6: prose[2] + "\n" + templates()["mit"][-1],
             7: templates()["bsd-3-clause"][-1] + by, **{k + 10: t for k, t in prose.items()}}
    expected = [(doc_id, *found) for doc_id, text in texts.items() for found in plain_scan(text)]
    found = scan_licences(documents(texts)).collect()
    assert sorted((r["doc_id"], r["line"], r["licence"], round(r["dice"], 9)) for r in found) == expected
    assert [r[:3] for r in expected[:4]] == [(1, 0, "mit"), (1, 1, "mit"), (1, 2, "cc-by-nc-4.0"), (1, 3, "apache-2.0")]
    assert [r[:3] for r in expected[4:7]] == [(5, n, "cc-by-4.0") for n in range(3)]


def test_finds_full_texts_wrapped_headers_and_notices_inside_lines(documents):
    known = templates()
    texts = {1: "This project is licensed under the MIT License.", 2: "Copyright 2020 Jane Doe. Released under the MIT License.",
             3: "/* " + known["gpl-2.0"][1].replace("\n", "\n * ") + " */"}
    full = {10 + k: (name, max(notices, key=len)) for k, (name, notices) in enumerate(known.items()) if len(max(notices, key=len)) > 1000}
    found = scan_licences(documents({**texts, **{k: "Licence\n\n" + text for k, (_, text) in full.items()}})).collect()
    assert {name for name, _ in full.values()} >= {"mit", "bsd-2-clause", "bsd-3-clause", "apache-2.0", "gpl-2.0", "gpl-3.0"}
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [
        (1, "mit"), (2, "mit"), (3, "gpl-2.0"), *((k, name) for k, (name, _) in full.items())]


def test_empty_table(documents):
    assert scan_licences(documents([])).count() == 0
