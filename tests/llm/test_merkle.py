"""Hash trees against a plain construction, on small made-up rows."""

from __future__ import annotations

import hashlib

from creditlab.llm import merkle
from pyspark.sql import functions as F


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def written_out(*values) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def test_roots_and_proofs(spark):
    # Groups of 1 to 37 rows, one of them null; ids in no order, with a null and a repeated row.
    sizes = {None: 3, "": 1, "a": 2, "b": 5, "é": 8, "z": 37}
    rows = [((i * 7919) % 1_009, group, f"text {i} ü", 5) for group, n in sizes.items() for i in range(n)] + [(None, "b", None, 1)] + [(5, "b", "", 2)] * 2
    table = spark.createDataFrame(rows, "id long, kind string, text string, path int")
    want: dict = {}
    for i, kind, text, _ in rows:
        want.setdefault(kind, []).append((i is not None, i or 0, digest(written_out(i, kind, text))))
    subroots = {kind: root_of([leaf for *_, leaf in sorted(found)]) for kind, found in want.items()}
    root = root_of([subroots[k] for k in sorted(subroots, key=lambda k: (k is not None, (k or "").encode()))])
    leaves = table.withColumn("leaf", merkle.leaf(F.col("id"), F.col("kind"), F.col("text")))
    for block_levels in (1, 2, 8):
        got = merkle.prove(leaves, "kind", ["id"], block_levels=block_levels).select(
            "*", merkle.folded(F.col("leaf"), F.col("path")).alias("same"), merkle.folded(F.sha2("leaf", 256), F.col("path")).alias("other"),
            merkle.siblings(F.col("path")).alias("siblings")).collect()
        assert sorted((r.kind or "", r.leaf) for r in got) == sorted((k or "", leaf) for k, found in want.items() for *_, leaf in found)
        for r in got:
            assert (r.subroot, r.root, r.same) == (subroots[r.kind], root, root) and r.other != root
        # A proof has the sibling first, and at most one digest a level.
        b = sorted(want["b"])
        first = next(r for r in got if r.leaf == b[0][2])
        assert first.siblings.startswith(b[1][2]) and len(first.siblings) <= 64 * (3 + 3)


def test_one_row_and_none(spark):
    only = digest("x")
    one = spark.createDataFrame([(only, None)], "leaf string, kind string")
    got = merkle.prove(one, "kind", ["leaf"]).collect()
    assert [(r.leaf, r.subroot, r.root, r.path) for r in got] == [(only, only, only, [])]
    assert merkle.prove(one.limit(0), "kind", ["leaf"]).count() == 0
