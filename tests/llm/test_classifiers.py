"""The learnt classifiers on documents that their training left out."""

import zlib

from trackdensity.llm.compression import quality_scores
from trackdensity.llm.language import codewords, identify


def test_quality_of_held_out_documents(spark, documents, prose):
    texts = {k * 10 + n: t[n:] for k, t in prose.items() for n in range(6)}
    texts |= {1000 + k: t.upper().replace(" ", "%% ") for k, t in texts.items() if k % 2}
    labels = spark.createDataFrame([(k, int(k < 1000), None) for k in texts] + [(1, 1, 0), (None, 0, 0), (5000, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    rows = quality_scores(documents([*texts.items(), (7000, None), (7001, ""), (None, prose[1])]), labels).collect()
    assert len(rows) == len(texts) + 3 and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["doc_id"] in texts and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert held and all(r["held_out"] for r in held)
    assert sum(r["predicted"] == (r["doc_id"] < 1000) for r in held) >= 0.95 * len(held)


def test_quality_without_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality_scores(documents({1: "a", 2: None}), labels).collect()] == [0.5, 0.5]
    assert quality_scores(documents([]), labels).count() == 0


def test_codewords_differ():
    for classes in (2, 3, 5, 12):
        codes = codewords(classes)
        least = min((a != b).sum() for k, a in enumerate(codes) for b in codes[:k])
        assert len(codes) == classes and least >= (1 if classes == 2 else 2)


def test_languages_of_held_out_documents(spark, prose):
    endings = {"aa": "tion", "bb": "keit", "cc": "mente"}  # made-up languages that differ in their word endings
    rows = [(k * 3 + n, " ".join(w + end for w in text.split()[:40]), lang)
            for k, text in prose.items() for n, (lang, end) in enumerate(endings.items())]
    odd = [(900, None, "aa"), (901, "12 34 !?", "aa"), (902, "", None), (903, "x", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify(docs).collect()}
    held = [(i, lang) for i, _, lang in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all(found[i]["held_out"] for i, _ in held)
    assert sum(found[i]["lang_pred"] == lang for i, lang in held) >= 0.95 * len(held)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and found[903]["lang_pred"] in endings
    assert all(0 <= r["score"] <= 1 for r in found.values())
    unknown = identify(docs.withColumn("lang", docs.lang.substr(1, 0)).replace("", None, "lang")).collect()
    assert {r["lang_pred"] for r in unknown} == {"und"} and identify(docs.limit(0)).count() == 0


def test_rare_languages_and_those_of_long_texts_are_learned(spark, prose):
    endings = {"aa": "tion", "bb": "keit"}  # made-up languages that differ in their word endings
    rows = [(k * 1000 + n, " ".join(w + end for w in text.split()[:20]), lang)
            for k, text in prose.items() for n in range(100) for lang, end in endings.items()]
    rows += [(100_000 + k, " ".join(w + "mente" for w in prose[k].split()), "rare") for k in range(1, 11)]
    rows += [(200_000 + k, " ".join(w + "ovych" for w in prose[k].split()) * 120, "long") for k in range(1, 11)]
    assert min(len(text) for _, text, lang in rows if lang == "long") > 20_000
    found = {r["doc_id"]: r["lang_pred"] for r in identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                                           most_labelled=20).collect()}
    assert all(found[i] == lang for i, _, lang in rows if i > 100_000)


def test_one_language_and_texts_without_letters(spark, prose):
    rows = [(k, text, "aa") for k, text in prose.items()] + [(900, "½ ²", "aa"), (901, "٣ 12", "aa")]
    found = {r["doc_id"]: r["lang_pred"] for r in identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found.pop(900) == found.pop(901) == "und" and set(found.values()) == {"aa"}


def test_a_rare_label_is_learned(spark, documents, prose):
    texts = {k * 1000 + n: t[n:] for k, t in prose.items() for n in range(0, 150)}
    rare = {100_000 + k: prose[k].upper().replace(" ", "%% ") for k in range(1, 11)}
    labels = spark.createDataFrame([(k, int(k < 100_000)) for k in [*texts, *rare]], "doc_id long, quality int")
    found = {r["doc_id"]: r["predicted"] for r in quality_scores(documents({**texts, **rare}), labels).collect()}
    assert not any(found[k] for k in rare) and sum(found[k] for k in texts) > 0.99 * len(texts)
