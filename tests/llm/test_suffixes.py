import numpy as np
from trackdensity.llm import suffixes
from trackdensity.llm.suffixes import suffix_array, without_repeats, words_at, whole_characters


def plain_removal(texts, least):
    """What stays of each text, and its number of removed runs, by looking up every string of ``least`` bytes."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        strings = [data[k:k + least] for k in range(len(data) - least + 1)]
        covered = np.zeros(len(data) + 1, bool)
        for k, string in enumerate(strings):
            if string in seen:
                covered[k:k + least] = True
        seen.update(strings)
        runs = int((covered[1:] & ~covered[:-1]).sum() + covered[0])
        out[doc_id] = (bytes(b for b, c in zip(data, covered) if not c), int(covered.sum()), runs)
    return out


def test_suffix_array_sorts_the_wanted_suffixes():
    data = np.frombuffer(b"banana bandana aaaaaaaaaaaaaaaaaaaa cabana banana bandana bbbb" * 3 + b"a" * 40, np.uint8)
    wanted = np.zeros(len(data), bool)
    wanted[3:150:2] = wanted[20:60] = True
    order = suffix_array(data, words_at(np.r_[data, np.zeros(8, np.uint8)]), wanted, 20)
    assert sorted(order) == np.flatnonzero(wanted).tolist()
    prefixes = [data[k:k + 20].tobytes() for k in order]
    assert prefixes == sorted(prefixes)


def texts_with_repeats(prose):
    shared = prose[2] + prose[3][:300]
    return {**prose, 60: shared, 61: "é" + shared[5:], 62: shared[:49], 63: "x" + shared[:50] + "y", 64: "a" * 200, 65: "b" + "a" * 60,
            66: None, 67: "", 68: (prose[4] + "\n") * 3, 69: "ü" * 80 + shared[40:], 0: prose[7][20:90]}


def compare(documents, texts, least=50):
    found = without_repeats(documents(texts), least)
    assert found.columns == [*documents({1: ""}).columns, "kept", "n_removed", "n_spans"]
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in found.collect()} == plain_removal(texts, least)


def test_removal_matches_plain_version(documents, prose):
    compare(documents, texts_with_repeats(prose))


def test_passages_shared_by_very_many_documents(documents, prose):
    compare(documents, {k: f"{prose[1 + k % 40][:k % 90]} {prose[5][:240]} {prose[1 + k * 7 % 40][k % 50:]}" for k in range(120)})


def test_long_texts_are_cut_in_overlapping_segments(documents, prose):
    long = " ".join(prose.values())
    long += long[::-1] * (2 + suffixes.SEGMENT // len(long))
    compare(documents, {5: long, 3: long[suffixes.SEGMENT - 80:suffixes.SEGMENT + 90], 7: "z" + long})


def test_null_ids_and_repeated_rows(documents, prose):
    found = without_repeats(documents([(None, prose[1]), (1, prose[1]), (2, prose[1]), (2, prose[1])])).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in found) == [(0, len(prose[1])), (1, len(prose[1])), (2, 0), (2, 0)]
    assert without_repeats(documents([])).count() == 0


def test_split_characters_go_whole():
    text = "aé€𝄞z".encode()
    for a in range(len(text) + 1):
        for b in range(a, len(text) + 1):
            assert whole_characters(text[a:b]).decode() == text[a:b].decode(errors="ignore")
