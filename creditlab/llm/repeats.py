"""Removing long passages that occur more than once, through a suffix order of the corpus.

A byte goes if a string of `length` bytes that covers it also starts somewhere else, in the
same document or another.

1. Every string of `length` bytes has an anchor: its substring of `ANCHOR` bytes with the
   smallest hash, the first of equals. Runs of strings with the same anchor make a segment of
   less than twice `length` bytes. Equal strings have equal anchors at the same distance, so
   only segments whose anchor occurs again can repeat, and only in line with each other.
2. Equal segments are kept once, with their number. The distinct ones, lined up at their
   anchors, form collections. From the last column to the first, each round inserts one symbol
   per segment: it updates the suffix order, whose preceding symbols are that column of the
   collection's Burrows-Wheeler transform, and the common prefix of neighbours. Suffixes of
   different columns never meet, so each round orders its own column only. Columns lie in
   sequential files in the shared folder. The segments of a crowded anchor are dealt to parts, and every
   two parts meet in a collection, so that no task holds them all.
3. Suffixes that share at least `length` bytes with a neighbour, or whose segment occurs more
   than once, mark their bytes in every document that holds the segment.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.llm.syncmers import BASE, INVERSE, powers, scrambled
from creditlab.llm.warc import as_uri
from creditlab.plans.workspace import run_dir, written

LENGTH = 400
ANCHOR = 48
# Anchors with more distinct segments than this are compared in cells of at most about twice as many.
CELL = 50_000
# Columns read from a file at once.
COLUMNS_PER_READ = 64
# Fills segments to equal width; no byte of UTF-8 text has this value.
NONE = 0xFF
# Strings whose anchors are looked for at once; longer texts are read in slices.
SLICE = 1_000_000
SEGMENTS = "id long, start long, size int, lead int, anchor long, segment binary, step int, times long"


def segments(data: bytes, length: int, anchor: int, slice_bytes: int = SLICE) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(start, end, anchor position, anchor hash, step, times) of the runs of `length`-byte strings
    that share an anchor; `end` is the end of the run's last string. Where text repeats itself at
    once, as padding does, equal segments follow each other `step` bytes apart: one row stands for
    `times` of them."""
    for first in range(0, len(data) - length + 1, slice_bytes):
        part = data[first:first + slice_bytes + length - 1]
        codes = np.frombuffer(part, "u1").astype("u8")
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((codes + np.uint64(1)) * powers(BASE, len(codes)), dtype="u8")])
        hashes = scrambled((sums[anchor:] - sums[:-anchor]) * powers(INVERSE, len(codes) - anchor + 1))
        # The upper half of the hash decides, then the position.
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype="u8")
        span, width = length - anchor + 1, 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if span > width:
            least = np.minimum(least[:width - span], least[span - width:])
        at = (least & np.uint64(0xFFFFFFFF)).astype("i8")
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        ends = np.r_[starts[1:], len(at)] - 1 + length
        at, value, steps = at[starts], hashes[at[starts]].view("i8"), np.diff(starts)
        alike = (np.diff(ends) == steps) & (np.diff(at) == steps) & (value[1:] == value[:-1])
        joined = alike & np.r_[True, ~alike[:-1] | (steps[1:] == steps[:-1])][:len(alike)]
        runs = np.flatnonzero(np.r_[True, ~joined])
        for i, j in zip(runs.tolist(), [*(runs[1:] - 1).tolist(), len(starts) - 1]):
            step = int(starts[i + 1] - starts[i]) if j > i else 0
            periodic = j > i and part[starts[i]:ends[j] - step] == part[starts[i] + step:ends[j]]
            for k in (i,) if periodic else range(i, j + 1):
                yield int(starts[k]) + first, int(ends[k]) + first, int(at[k]) + first, int(value[k]), step if periodic else 0, j - i + 1 if periodic else 1


def suffix_rounds(columns: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Insert one symbol per segment and round, from the last column to the first. Yields per
    round the suffix order (segment numbers), each suffix's common prefix with the one before
    it, and the symbols inserted, in that order."""
    order = common = None
    for column in columns:
        if order is None:
            order, common = np.arange(len(column)), np.zeros(len(column) + 1, "i4")
        symbols = column[order]
        rank = np.argsort(symbols, kind="stable")
        symbols = symbols[rank]
        # Neighbours with the same new symbol share one more than the least common prefix
        # between their old places.
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != NONE)) + 1
        now = np.zeros(len(column) + 1, "i4")
        if len(same):
            between = np.column_stack([rank[same - 1] + 1, rank[same] + 1]).ravel()
            now[same] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[rank], now
        yield order, common[:-1], symbols


class Collection:
    """Segments lined up at their anchors, stored column by column in a file of its own in `folder`
    (a URI), which is deleted once the columns have been read."""

    def __init__(self, length: int, anchor: int, folder: str):
        from pyarrow import fs

        self.length, self.before, self.width = length, length - anchor, 2 * length - anchor
        self.store, path = fs.FileSystem.from_uri(folder)
        self.store.create_dir(path, recursive=True)
        self.path, self.blocks = f"{path}/{uuid.uuid4().hex}", []
        self.file = self.store.open_output_stream(self.path, compression=None)
        self.leads, self.sizes, self.copies = (np.empty(0, "i8") for _ in range(3))

    def add(self, parts: list[bytes], leads: np.ndarray, copies: np.ndarray) -> None:
        rows = np.full((len(parts), self.width), NONE, "u1")
        for row, part, lead in zip(rows, parts, leads):
            row[self.before - lead:self.before - lead + len(part)] = np.frombuffer(part, "u1")
        self.file.write(np.ascontiguousarray(rows.T).tobytes())
        self.blocks.append(len(parts))
        self.leads, self.copies = np.r_[self.leads, leads], np.r_[self.copies, copies]
        self.sizes = np.r_[self.sizes, np.array([len(p) for p in parts], "i8")]

    def columns(self) -> Iterator[np.ndarray]:
        """The columns, last one first."""
        self.file.close()
        with self.store.open_input_file(self.path) as file:
            for end in range(self.width, 0, -COLUMNS_PER_READ):
                start, read, at = max(0, end - COLUMNS_PER_READ), [], 0
                for rows in self.blocks:
                    file.seek(at + start * rows)
                    read.append(np.frombuffer(file.read((end - start) * rows), "u1").reshape(end - start, rows))
                    at += rows * self.width
                yield from np.concatenate(read, axis=1)[::-1]
        self.store.delete_file(self.path)

    def repeated_runs(self) -> tuple[list[list[int]], list[list[int]]]:
        """For each segment, the starts and the ends of its bytes that a repeated string covers."""
        n = len(self.leads)
        first, last = self.before - self.leads, self.before - self.leads + self.sizes - self.length
        starts: list[list[int]] = [[] for _ in range(n)]
        ends: list[list[int]] = [[] for _ in range(n)]
        for j, (order, common, _) in zip(range(self.width - 1, -1, -1), suffix_rounds(self.columns()), strict=True):
            if j > self.before:  # no string starts behind its anchor
                continue
            long = common >= self.length
            hit = (self.copies > 1) & (first <= j) & (j <= last)
            hit[order] |= long | np.r_[long[1:], False]
            for i in np.flatnonzero(hit).tolist():
                at = j - int(first[i])
                if starts[i] and starts[i][-1] <= at + self.length:
                    starts[i][-1] = at
                else:
                    starts[i].append(at)
                    ends[i].append(at + self.length)
        return starts, ends


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, cell: int = CELL) -> DataFrame:
    """(id, spans): for each document of `docs` (id, text) that repeated strings touch, the byte
    spans (from, to) they cover, in no set order and possibly overlapping."""
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                data = text.encode()
                rows += [(key, a, b - a, at - a, value, xxhash.xxh3_128_digest(data[a:b]), step, times)
                         for a, b, at, value, step, times in segments(data, length, anchor)]
            yield pd.DataFrame(rows, columns=["id", "start", "size", "lead", "anchor", "segment", "step", "times"])

    def text_of(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                data = text.encode()
                rows += [(w["anchor"], w["segment"], w["copies"], w["lead"], data[w["start"]:w["start"] + w["size"]]) for w in wanted]
            yield pd.DataFrame(rows, columns=["anchor", "segment", "copies", "lead", "data"])

    def match(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        collection, names = None, {}
        for batch in batches:
            # Cells of a crowded anchor may share a task, and with it their segments.
            batch = batch[[s not in names for s in batch["segment"]]].drop_duplicates("segment")
            if len(batch):
                collection = collection or Collection(length, anchor, folder)
                collection.add(batch["data"].tolist(), batch["lead"].to_numpy("i8"), batch["copies"].to_numpy("i8"))
                names |= dict.fromkeys(batch["segment"])
        if names:
            rows = pd.DataFrame({"segment": list(names)}).assign(**dict(zip(("starts", "ends"), collection.repeated_runs())))
            yield rows[rows["starts"].map(len) > 0]

    folder = as_uri(run_dir(docs.sparkSession, "segment-columns"))
    found = written(docs.select("id", "text").mapInPandas(cut, SEGMENTS), "segments")
    # Written first, so that the join can split an anchor that much of the corpus shares.
    again = written(found.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor"), "anchors-seen-again")
    maybe = written(found.join(again, "anchor", "left_semi"), "repeated-anchors")
    # Equal segments are read from one of the documents that hold them.
    distinct = written(maybe.groupBy("segment").agg(F.sum("times").alias("copies"), F.min(F.struct("id", "start", "size", "lead", "anchor")).alias("at")),
                       "distinct-segments")
    wanted = distinct.groupBy("at.id").agg(F.collect_list(F.struct("segment", "copies", "at.start", "at.size", "at.lead", "at.anchor")).alias("wanted"))
    texts = docs.join(wanted, "id").select("text", "wanted").mapInPandas(text_of, "anchor long, segment binary, copies long, lead int, data binary")
    # At most one row per `cell` segments; written, so that Spark knows its size when it joins.
    crowded = written(distinct.groupBy("at.anchor").count().where(F.col("count") > cell)
                      .select("anchor", F.ceil(F.col("count") / cell).cast("int").alias("parts")), "crowded-anchors")
    dealt = (texts.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("segment"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    cells = dealt.repartition("anchor", F.least("part", "other"), F.greatest("part", "other")).select("segment", "copies", "lead", "data")
    runs = written(cells.mapInPandas(match, "segment binary, starts array<int>, ends array<int>"), "repeated-runs")
    run = F.explode(F.arrays_zip("starts", "ends")).alias("run")
    # A segment that follows itself is repeated as a whole, up to its last copy.
    return (maybe.join(runs, "segment").select("id", "start", (F.col("step") * (F.col("times") - 1)).alias("further"), run)
            .select("id", (F.col("start") + F.col("run.starts")).alias("from"), (F.col("start") + F.col("run.ends") + F.col("further")).alias("to"))
            .groupBy("id").agg(F.collect_set(F.struct("from", "to")).alias("spans")))


def without(data: bytes, spans: Iterable[tuple[int, int]]) -> tuple[bytes, int]:
    """`data` without the bytes of `spans`, and the number of separate runs removed."""
    kept, done, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > done or not runs:
            kept.append(data[done:start])
            runs += 1
        done = max(done, end)
    return b"".join([*kept, data[done:]]), runs


def wordy(data: bytes, spans: Iterable[tuple[int, int]], length: int, min_words: int) -> list[tuple[int, int]]:
    """The runs of `spans` that hold at least `min_words` whole words. Spans belong to one run if
    every string of `length` bytes between them is repeated too, not if they only touch."""
    runs: list[list[int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1] - length + 1:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])

    def inside_word(at: int) -> bool:
        return 0 < at < len(data) and not data[at - 1:at].isspace() and not data[at:at + 1].isspace()

    return [(a, b) for a, b in runs if len(data[a:b].split()) - inside_word(a) - inside_word(b) >= min_words]


def remaining(text: str, spans: str, whole_characters: bool = False, length: int = LENGTH, min_words: int = 0) -> Column:
    """kept and n_spans of a text column without its column of spans, as one struct. kept is
    binary and may begin or end inside a character, or text without such parts of characters."""
    @F.pandas_udf(f"kept {'string' if whole_characters else 'binary'}, n_spans long")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for data, spans in zip(map(str.encode, texts), found):
            spans = [(s["from"], s["to"]) for s in spans] if spans is not None else []
            rows.append(without(data, wordy(data, spans, length, min_words) if min_words else spans))
        return pd.DataFrame([(k.decode(errors="ignore") if whole_characters else k, n) for k, n in rows], columns=["kept", "n_spans"])

    return remove(F.coalesce(text, F.lit("")), F.col(spans))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   anchor: int = ANCHOR, whole_characters: bool = False, cell: int = CELL, min_words: int = 0) -> DataFrame:
    """`docs` with two more columns: kept, what is left of the text (see `remaining`), and n_spans,
    the number of separate runs removed; they replace columns of these names.

    Null texts count as empty. A repeated row repeats every string of its text. Ids are integers
    that name one text each; rows with a null id are kept whole and not compared. Texts shorter
    than `length` bytes are kept whole, and so are repeated passages of fewer than `min_words` words.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id is not null")
    spans = written(repeated_spans(texts, length, anchor, cell).select(F.col("id").alias("_id"), F.col("spans").alias("_spans")), "repeated-spans")
    joined = docs.join(spans, docs[id_col].cast("long") == spans["_id"], "left")
    return (joined.withColumn("_left", remaining(text_col, "_spans", whole_characters, length, min_words))
            .withColumns({"kept": F.col("_left.kept"), "n_spans": F.col("_left.n_spans")}).drop("_id", "_spans", "_left"))
