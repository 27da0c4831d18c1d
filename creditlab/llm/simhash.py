"""SimHash near-duplicates: fingerprints that differ in few bits are linked.

A fingerprint is cut into more blocks than bits may differ, so a close pair agrees on
several whole blocks. Fingerprints meet on every choice of that many blocks, their Hamming
distance is verified where they meet, and linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlab.llm.components import components
from creditlab.plans.workspace import written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints that should meet on a key at most, if they were spread evenly.
EXPECTED_MEETING = 8
# Keys shared by more fingerprints than this are compared in cells of twice as many.
CELL = 20_000


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the text's word shingles, repeats included: a bit is set if it is
    set in over half the shingles' hashes. ASCII letters count as lower case, ASCII white space
    separates words, fewer words make one shingle, and a text without words gives 0."""
    import xxhash

    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined, starts = b" ".join(parts), [0]
    for part in parts:
        starts.append(starts[-1] + len(part) + 1)
    ends = starts[words:] or starts[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends)), "<u8", len(ends))
    ones = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, bits): each row's fingerprint as a signed 64-bit integer; null text counts as empty."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], "u8").view("i8"))

    return docs.select(F.col(id_col).alias("id"), bits(F.coalesce(text_col, F.lit(""))).alias("bits"))


def block_masks(distinct: int, max_bits: int = MAX_BITS) -> list[int]:
    """The masks under which fingerprints meet. Of n blocks, n - max_bits stay equal in a close
    pair; n is the smallest number whose keys spread `distinct` fingerprints thinly enough.
    Any n finds every close pair."""
    for blocks in range(max_bits + 1, 65):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        kept = blocks - max_bits
        if distinct / 2 ** (64 * kept // blocks) <= EXPECTED_MEETING or blocks == max_bits + 4:
            return [sum(choice) for choice in combinations(parts, kept)]
    raise ValueError("max_bits must be below 64")


def linked(bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join the close fingerprints of one cell: a spanning forest, not every pair.
    From each reached fingerprint, the unreached ones within `max_bits` are reached next."""
    unreached = np.arange(len(bits))
    while len(unreached):
        queue, unreached = [unreached[0]], unreached[1:]
        while queue and len(unreached):
            at = queue.pop()
            close = np.bitwise_count(bits[unreached] ^ bits[at]) <= max_bits
            found, unreached = unreached[close], unreached[~close]
            yield from ((at, other) for other in found)
            queue.extend(found)


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, cell: int = CELL) -> DataFrame:
    """Links (a, b) between nodes (node, bits), with distinct bits, that connect exactly what
    all pairs within `max_bits` would connect."""
    masks = block_masks(nodes.count(), max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("block"))
                               for i, m in enumerate(signed)]))
    keyed = nodes.select("node", "bits", keys.alias("key")).select("node", "bits", "key.mask", "key.block")
    # A crowded key is cut into parts, and every two parts meet in a cell of their own.
    crowded = (keyed.groupBy("mask", "block").count().where(F.col("count") > cell)
               .select("mask", "block", F.ceil(F.col("count") / cell).cast("int").alias("parts")))
    split = keyed.join(crowded, ["mask", "block"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = (split.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("node", "bits", "mask", "block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def verify(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in _with_end(batches):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            key = rows[["mask", "block", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
            ends = np.r_[starts[1:], len(rows)]
            if batch is not None:  # the last cell may go on in the next batch
                held, starts, ends = rows.iloc[starts[-1]:], starts[:-1], ends[:-1]
            node, bits, found = rows["node"].to_numpy(), rows["bits"].to_numpy().view("u8"), []
            for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                found += [(node[a + i], node[a + j]) for i, j in linked(bits[a:b], max_bits)]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    order = ["mask", "block", "low", "high"]
    return cells.repartition(*order).sortWithinPartitions(*order).mapInPandas(verify, "a long, b long")


def _with_end(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of `docs`: `id_col`, fingerprint (16 hexadecimal digits) and component_id,
    the smallest id reachable over links of at most `max_bits` differing bits.

    Null and empty texts have fingerprint zero and are linked like any other. Equal fingerprints
    are one node, so thousands of copies cost no more than one. A row with a null id belongs to
    the component of its fingerprint, which is null if no row in it has an id. Other columns are
    ignored.
    """
    marked = written(fingerprints(docs, id_col, text_col, words), "fingerprints")
    nodes = written(marked.where("id is not null").groupBy("bits").agg(F.min("id").alias("node")), "fingerprint-nodes")
    found = components(near_links(nodes, max_bits))
    classes = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes, "bits", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
