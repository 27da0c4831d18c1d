"""Packing tokenised documents into fixed windows by best-fit decreasing.

Documents are cut into full windows first; the remainders, longest first, each go to the
open window with the least room that still holds them. Pieces of equal length are
interchangeable, so the packing is decided on counts by length: at most `window` numbers,
however large the corpus. A segment tree over remaining capacity finds the tightest open
window, whole runs of windows are filled at once, and pieces then look up their place by
their number among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlab.llm.ranks import number_rows
from creditlab.plans.workspace import written

WINDOW = 2048
END_OF_DOCUMENT = 1
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long"
# How byte-level vocabularies of this family split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Token ids, as little-endian unsigned 32-bit bytes, of a byte-level BPE tokenizer.

    The definition's vocabulary is handed to a faster encoder of the same scheme; only texts
    that hold a special token's string go through the definition's own tokenizer.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        model = json.loads(definition)
        self.special = [t["content"] for t in model["added_tokens"]]
        # Byte-level vocabularies write printable bytes as themselves and the others, in order,
        # as the characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in self.special}
        self.plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.whole.encode(text, add_special_tokens=False).ids
        else:
            ids = self.plain.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """One row per piece: every full window of a document and its remainder, with the
    document's ids before it, its length, the CRC-32 of its ids and the document's length."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(definition)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = encoder.ids(text) + END_OF_DOCUMENT.to_bytes(4, "little")
                total = len(ids) // 4
                rows += [(key, at, min(window, total - at), zlib.crc32(ids[4 * at:4 * (at + window)]), total)
                         for at in range(0, total, window)]
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(cut, PIECES)


class TightestFit:
    """A segment tree over capacities 0..size-1 that finds the smallest one in use from a
    given capacity on."""

    def __init__(self, size: int):
        self.leaves = 1 << (size - 1).bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, capacity: int, used: bool) -> None:
        node = capacity + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def at_least(self, capacity: int) -> int | None:
        node = capacity + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: everything under its parent from here on is seen
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def plan(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over `counts` (pieces by length, each at most `window`).

    Returns (length, first, end, sequence, offset): the pieces numbered first..end-1 among
    those of that length go to the sequences from `sequence` on, one each, at `offset`.
    """
    tree, placed, opened = TightestFit(window + 1), [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # capacity: runs of (first sequence, how many)
    for length in sorted(counts, reverse=True):
        done = 0
        while left := counts[length] - done:
            capacity = tree.at_least(length)
            if capacity is None:
                capacity, per = window, window // length
                first, many = opened, -(-left // per)
                opened += many
            else:
                per = capacity // length
                first, many = room[capacity].pop()
                if (need := -(-left // per)) < many:
                    room[capacity].append((first + need, many - need))
                    many = need
                tree.mark(capacity, bool(room[capacity]))
            # The tightest window stays the one just used until the length no longer fits, so
            # each takes `per` pieces; the last of the run may take fewer.
            full = min(many, left // per)
            for start, run, each in ((first, full, per), (first + full, many - full, left - full * per)):
                if run:
                    for k in range(each):
                        placed.append((length, done, done + run, start, window - capacity + k * length))
                        done += run
                    if rest := capacity - each * length:
                        room[rest].append((start, run))
                        tree.mark(rest, True)
    return placed


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW) -> DataFrame:
    """One row per piece: `id_col`, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document is its token ids and an end mark; a null text counts as empty and is the end
    mark alone. Ids that can't be read as integers are null. Repeated rows are packed as often
    as they occur; other columns are ignored. `tokenizer` is the path of a byte-level BPE
    definition, by default byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = written(token_pieces(docs, id_col, text_col, tokenizer, window), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `window` rows
    places = pieces.sparkSession.createDataFrame(
        pd.DataFrame(plan(counts, window), columns=["of_length", "first", "end", "sequence", "offset"], dtype="int64"),
        "of_length long, first long, end long, sequence long, offset long")
    numbered = number_rows(pieces, ["length"], ["id", "start"])
    here = (F.col("length") == F.col("of_length")) & (F.col("row_index") >= F.col("first")) & (F.col("row_index") < F.col("end"))
    # The plan has a few runs per pair of length and capacity, so its size is bounded too.
    return numbered.join(F.broadcast(places), here).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.col("row_index") - F.col("first")).alias("sequence_id"), "offset")
