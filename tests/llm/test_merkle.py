import random
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F
from trackdensity.llm.merkle import downward_sweep, folded, levels_of, merkle_manifest, row_digest, siblings, upward_sweep


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, width):
    """The root, and per leaf the siblings before and after it on each level."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + width] for k in range(0, len(nodes), width)]
        for leaf, at in enumerate(place):
            run = runs[at // width]
            proofs[leaf].append(("".join(run[:at % width]), "".join(run[at % width + 1:])))
            place[leaf] = at // width
        nodes = [digest(*run) for run in runs]
    return nodes[0], proofs


def test_sweeps_match_a_plain_tree():
    for width in (2, 3, 5):
        for n in [*range(1, 30), 81, 82, 200]:
            leaves = [digest(str(k)) for k in range(n)]
            levels = levels_of(n, width)
            runs, root = upward_sweep(leaves, levels, width)
            assert (root, downward_sweep(runs, [], n, levels, width)) == plain_tree(leaves, width)


def test_manifest_of_uneven_sources(spark):
    draw = random.Random(3)
    sizes = {"big": 7000, "é": 10, None: 4, "": 1, "a": 3, "b": 28}  # the big one takes more than one subtree
    rows = [(k, source, f"text {k}\n", "x", "y") for k, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "a", None, "x", "y"), rows[7003], rows[7003]]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string, tree string")
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    found = merkle_manifest(leaves).select("*", folded(F.col("leaf"), F.col("proof")).alias("again"),
                                           siblings(F.col("proof")).alias("joined")).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = {}
    for i, source, text, _, _ in rows:
        sources.setdefault(source, []).append((i is not None, i or 0, digest(field(i), field(source), field(text)), i))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([r[2] for r in sorted(sources[s])], 3) for s in order]
    root, tops = plain_tree([t[0] for t in trees], 3)
    expected = Counter((r[3], r[2], s, tree[0], tuple(proof + top)) for s, tree, top in zip(order, trees, tops)
                       for r, proof in zip(sorted(sources[s]), tree[1]))
    assert expected == Counter((r["doc_id"], r["leaf"], r["source"], r["subroot"], tuple(map(tuple, r["proof"]))) for r in found)
    assert {r["root"] for r in found} == {r["again"] for r in found} == {root} and {r["tree"] for r in found} == {"y"}
    assert all(r["joined"] == "".join(a + b for a, b in r["proof"]) for r in found[:50])


def test_one_row_is_its_own_root_and_none_gives_none(documents):
    leaves = documents({5: "only"}).withColumn("leaf", row_digest(F.col("text")))
    row = merkle_manifest(leaves).first()
    assert row["root"] == row["subroot"] == row["leaf"] == digest("4:only") and row["proof"] == []
    assert merkle_manifest(leaves.limit(0)).count() == 0
