"""Operators on documents, against brute force and exact round trips. All texts are made up."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from creditlab.llm import mixing, packing, quality, repeats, sharding, simhash, syncmers
from support import sf_dir

WORDS = "able bird cold door even fish gold hand iron joke king lamp moon note open pink quiz road sand tree".split()


def frame(spark, rows, columns="doc_id long, text string, source string, id string, size string"):
    return spark.createDataFrame(rows, columns)


def odd_rows(rng):
    """Null, empty, short, long, equal and repeated texts, under column names the operators use."""
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    texts += [None, "", " ", "a", "é" * 50, texts[0], texts[0] + " end", "ab " * 5_000]
    rows = [(i, t, rng.choice(["x", "y", None]), "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3]]


def test_mix_meets_targets_and_caps(spark):
    rows = odd_rows(random.Random(1))
    got = mixing.mix(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert all(r.taken == r.size * r.repeats and r.repeats <= 3 for r in got)
    source = {r[0]: r[2] for r in rows}
    taken = collections.Counter()
    for r in got:
        taken[source[r.doc_id]] += r.taken
    targets = {source[r.doc_id]: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in got))
    for s, target in targets.items():
        # The nearest sum of whole passes and a set of documents; one text is most of its source.
        sizes = [r.size for r in got if source[r.doc_id] == s]
        passes, sums = round(target) // sum(sizes), 1
        for size in sizes:
            sums |= sums << size
        best = min(abs(passes * sum(sizes) + n - target) for n in range(sum(sizes) + 1) if sums >> n & 1)
        assert abs(taken[s] - target) <= best + 1
    again = mixing.mix(frame(spark, rows).repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_fit_budget_reaches_the_best_sum():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.choice(np.arange(2, 40), 5, replace=False)
        counts = rng.integers(1, 4, 5)
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all() and 0 <= budget - (lengths * taken).sum() < 40


def test_fit_budget_takes_long_documents_that_come_nearer():
    for lengths, counts, budget, best in (([100_000, 10], [1, 1], 90_009, 100_000), ([100_000, 10], [1, 5_000], 99_990, 99_990),
                                          ([100_000, 10], [5, 1], 290_009, 300_000), ([100_000, 7], [1, 9], 40_000, 63)):
        lengths, counts = np.array(lengths), np.array(counts)
        taken = mixing.fit_budget(lengths, counts, budget, int((lengths * counts).sum()))
        assert (taken <= counts).all() and abs((lengths * taken).sum() - budget) <= abs(best - budget) + 10 * (best == budget)


def test_sharding_is_even_and_stable(spark):
    before, after = (sharding.fill_slots([f"s{i}" for i in range(n)], 10_007) for n in (20, 19))
    sizes = collections.Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.1 * len(before)
    rows = [(1, None, None, "a", "b"), (1, "x", None, "a", "b"), (None, "x", None, "a", "b")]
    got = sharding.place(frame(spark, rows), "doc_id").collect()
    assert len(got) == 3 and len({r.shard for r in got if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        sharding.fill_slots(["a"], 10)


def test_packing_places_every_token_once(spark):
    rows = odd_rows(random.Random(3))
    got = packing.pack(frame(spark, rows), window=64).collect()
    encoder = packing.Encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
    pieces = collections.defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    repeated = rows[-1][0]
    for key, text, *_ in rows[:-1]:
        ids = np.array([*encoder.whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        copies, cuts = 2 if key == repeated else 1, sorted({p[0] for p in pieces[key]})
        expected = [(a, b - a, zlib.crc32(ids[a:b].tobytes()), len(ids)) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
        assert cuts[0] == 0 and sorted(pieces[key]) == sorted(expected * copies)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_plan_uses_as_many_windows_as_best_fit_one_by_one():
    rng = np.random.default_rng(4)
    for _ in range(20):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 65, 30), rng.integers(1, 9, 30))}
        room = []
        for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            fits = [(r, i) for i, r in enumerate(room) if r >= length]
            if fits:
                room[min(fits)[1]] -= length
            else:
                room.append(64 - length)
        assert max(s + b - a for _, a, b, s, _ in packing.plan(counts, 64)) == len(room)


def test_simhash_equals_its_definition():
    rng = random.Random(11)
    texts = ["", " \t\n", "One", "one  TWO\x0bthree", "É é\u00a0x \x1f y Z w"] + [" ".join(rng.choices(WORDS, k=n)).title() for n in range(1, 40)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rows = odd_rows(random.Random(5))
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    bits = {k: int(r.fingerprint, 16) for k, r in got.items()}
    assert bits[60] == bits[61] == 0
    group = {k: k for k in bits}
    for _ in bits:
        group = {k: min(group[o] for o in bits if (bits[k] ^ bits[o]).bit_count() <= 4) for k in bits}
    assert {k: r.component_id for k, r in got.items()} == group


def test_crowded_keys_lose_no_link(spark):
    rng = random.Random(6)
    near = [sum(1 << b for b in rng.sample(range(63), rng.randint(0, 6))) for _ in range(150)]
    nodes = spark.createDataFrame([(i, b) for i, b in enumerate(sorted(set(near)))], "node long, bits long")
    from creditlab.llm.components import components
    whole, split = ({tuple(r) for r in components(simhash.near_links(nodes, 4, cell)).collect()} for cell in (10_000, 10))
    assert whole == split


@pytest.mark.parametrize("cell", [repeats.CELL, 3])
def test_repeats_equal_brute_force(spark, cell):
    rng = random.Random(7)
    passages = ["".join(rng.choice("abcdé") for _ in range(90)) for _ in range(4)]
    texts = [rng.choice(passages)[rng.randint(0, 40):] + "".join(rng.choice("xyzß") for _ in range(rng.randint(0, 50))) for _ in range(40)]
    texts += [None, "", "a" * 100, "ab" * 60, "x" + "-----|" * 30 + "y", "-----|" * 9 + "z", "q" * 45, "r" * 20, "é" * 70]
    got = repeats.remove_repeats(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string"),
                                 length=20, anchor=6, cell=cell).collect()
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + 20] for d in data for i in range(len(d) - 19))
    for r in got:
        d = data[r.doc_id]
        gone = {j for i in range(len(d) - 19) if seen[d[i:i + 20]] > 1 for j in range(i, i + 20)}
        assert bytes(r.kept) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert r.n_spans == sum(i - 1 not in gone for i in gone)


def test_segments_hold_every_string_once():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"ab", k=300)), b"a" * 500, b"x" + b"-----|" * 50 + b"yy", b"abc" * 100, b"a" * 20, b"a" * 19]
    for slice_bytes in (repeats.SLICE, 37):
        anchors: dict = {}
        for data in texts:
            seen = []
            for start, end, at, value, step, times in repeats.segments(data, 20, 6, slice_bytes):
                for k in range(times):
                    assert data[start:end] == data[start + k * step:end + k * step]
                    for i in range(start, end - 19):
                        seen.append(i + k * step)
                        assert anchors.setdefault(data[i:i + 20], (value, at - i)) == (value, at - i)
            assert sorted(seen) == list(range(len(data) - 19))
    assert len(list(repeats.segments(b"a" * 100_000, 400, 48))) <= 2


def test_a_long_text_of_one_letter(spark):
    docs = spark.createDataFrame([(1, "a" * 10_000_000), (2, "b" * 500 + "end"), (3, "c" * 400)], "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs).collect()}
    assert got == {1: (b"", 1), 2: (b"end", 1), 3: (b"c" * 400, 0)}


ODD_DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int, repeats int"


def test_pipeline_stages_take_odd_documents(spark):
    rng = random.Random(2)
    prose = [" ".join(rng.choices(WORDS, k=60)) + "." for _ in range(12)]
    rows = [(i if i < 8 else None, t, "en", "ab"[i % 2], len(t), f"own {i}", i, 1) for i, t in enumerate(prose)]
    rows += [(0, "another text of the same id", "en", "a", 27, "own", 0, 0), (50, None, None, None, None, None, None, None), (51, "", "en", "a", 0, "", 1, 1)]
    rows += [rows[2]] * 2
    docs = spark.createDataFrame(rows, ODD_DOCS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns and [f.dataType for f in got.schema] == [f.dataType for f in docs.schema]
        found = got.collect()
        # Every row that comes out has the other columns of one that went in.
        assert {(r.doc_id, r.kept, r.row, r.repeats) for r in found} <= {(r[0], *r[5:]) for r in rows}
        assert stage(spark, docs.limit(0), "").count() == 0
    taken = corpus_pipeline.mixed(spark, docs, "").groupBy("doc_id", "text").count().collect()
    want: dict = {}
    for r in mixing.mix(docs.withColumn("doc_id", F.struct("doc_id", F.xxhash64(*docs.columns).alias("values"))).select("doc_id", "text", "source")).collect():
        want[r.doc_id.doc_id] = want.get(r.doc_id.doc_id, 0) + r.repeats
    assert sum(r["count"] for r in taken if r.doc_id is None) == want[None] > 0
    assert sum(r["count"] for r in taken) == sum(want.values())
    assert corpus_pipeline.packed(spark, docs, "").select("doc_id").where("doc_id is null").count() >= 4


def test_pipeline_removes_passages_of_over_50_words(spark):
    rng = random.Random(11)
    long, short = (" ".join(rng.choice(WORDS) for _ in range(n)) for n in (51, 48))
    own = [" ".join(f"{rng.choice(WORDS)}{rng.randint(0, 10**6)}" for _ in range(60)) for _ in range(4)]
    assert len(long) < 400
    rows = [(i, f"{text} | {passage} | {text[::-1]}", "en", "x", 1) for i, (text, passage) in enumerate(zip(own, [long, long, short, short]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert all(got[i] == own[i] + own[i][::-1] for i in (0, 1))
    assert all(got[i] == rows[i][1] for i in (2, 3))


def test_anchors_are_closed_syncmers():
    def hashed(part, extra=0):
        total = sum((ord(c) + 1) * pow(syncmers.BASE, i, 1 << 64) for i, c in enumerate(part)) + extra
        return int(syncmers.scrambled(np.array([total % (1 << 64)], "u8"))[0])

    rng, k, inner = random.Random(12), syncmers.K, syncmers.INNER
    for text in ("", "a" * (k - 1), "a" * 40, "ab" * 30, "".join(rng.choices("abcdé😀 ", k=500))):
        expected = []
        for i in range(len(text) - k + 1):
            parts = [hashed(text[j:j + inner]) for j in range(i, i + k - inner + 1)]
            if min(parts) in (parts[0], parts[-1]):
                expected.append((i, hashed(text[i:i + k], k)))
        at, hashes = syncmers.anchors(text)
        assert list(zip(at.tolist(), hashes.tolist())) == expected


def test_fingerprints_follow_edits():
    rng = random.Random(8)
    text = " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(2_000))
    other = " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(2_000))
    edited = text[:len(text) * 3 // 4] + other[:len(text) // 4]
    a, b, c = map(syncmers.sketch, (text, edited, other))
    assert syncmers.resemblance(a, a) == 1 and 0.4 < syncmers.resemblance(a, b) < 0.8 and syncmers.resemblance(a, c) < 0.1
    assert syncmers.sketch("") == "" and syncmers.sketch("hi") == syncmers.sketch("hi") != ""
    shifted, _ = syncmers.anchors("new start. " + text)
    assert set(syncmers.anchors(text)[0] + 11) <= set(shifted)


def test_long_texts_that_share_a_passage_are_alike():
    rng = random.Random(9)
    one, other, passage = ("".join(rng.choices("abcdefghij klmnop", k=n)) for n in (400_000, 400_000, 4_000))
    alone, ours, theirs = map(syncmers.sketch, (passage, one + passage, passage + other))
    assert 0 < syncmers.resemblance(ours, theirs) < 0.05
    # What is kept of a long text doesn't depend on what stands around it.
    always = [alone[i:i + 8] for i in range(0, len(alone), 8) if int(alone[i:i + 8], 16) < syncmers.ALWAYS]
    assert len(always) > 20 and set(always) <= {ours[i:i + 8] for i in range(0, len(ours), 8)}


def test_quality_agrees_with_held_out_labels(spark):
    docs, labels = (spark.read.parquet(f"{sf_dir()}/{t}.parquet") for t in ("documents", "labels"))
    rated = quality.classify(docs).join(labels, "doc_id").select("keep", "quality").collect()
    assert np.mean([r.keep == bool(r.quality) for r in rated]) > 0.97


def test_empty_tables(spark):
    none = frame(spark, [])
    for result in (mixing.mix(none), sharding.place(none, "doc_id"), packing.pack(none), simhash.near_duplicates(none),
                   repeats.remove_repeats(none), quality.classify(none)):
        assert result.count() == 0
