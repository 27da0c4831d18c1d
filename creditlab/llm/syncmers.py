"""Document fingerprints from closed syncmers.

A k-mer (k characters in a row) is an anchor if the smallest hash among its inner
substrings lies at its first or last position. Whether a k-mer is an anchor depends on it
alone, so an edit only disturbs anchors that overlap it, and texts that share a passage share
the passage's anchors in the same order. A fingerprint keeps, in text order, every anchor whose
hash is below a fixed threshold, so that their number grows with the text and each stays whatever
the rest of the text is. Texts with few such anchors also keep those with the next smallest hashes.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

K = 16
INNER = 6
KEPT = 128
# Anchors whose first 32 bits are below this are always kept: one in 16, or about one in 90 characters.
ALWAYS = 1 << 28
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


_known_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_known_powers.get(base, ())) < n:
        table = np.full(max(n, 1 << 16), base, "u8")
        table[0] = 1
        _known_powers[base] = np.multiply.accumulate(table)
    return _known_powers[base][:n]


def scrambled(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all 64."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA3AAACF76A5DF2C5)
    return h ^ (h >> np.uint64(32))


def anchors(text: str, k: int = K, inner: int = INNER) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in characters) and 64-bit hashes of the text's closed syncmers."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")
    n = len(codes) - k + 1
    if n < 1:
        return np.empty(0, "i8"), np.empty(0, "u8")
    # Sums of code * base**i give the hash of any substring by one subtraction, once the
    # power at its start is divided out.
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((codes + np.uint64(1)) * powers(BASE, len(codes)), dtype="u8")])
    undo = powers(INVERSE, len(codes))
    small = scrambled((sums[inner:] - sums[:-inner]) * undo[:len(codes) - inner + 1])
    span = k - inner + 1
    least, width = small, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[span - width:][:n])
    at = np.flatnonzero((least == small[:n]) | (least == small[span - 1:]))
    return at, scrambled((sums[at + k] - sums[at]) * undo[at] + np.uint64(k))


def sketch(text: str, k: int = K, inner: int = INNER, kept: int = KEPT) -> str:
    """The fingerprint: anchors in text order, 8 hexadecimal digits each; all those below the
    threshold, and at least `kept` if the text has so many. A text without anchors, as very short ones are, is one anchor as a whole; the empty text has none."""
    _, hashes = anchors(text, k, inner)
    if not len(hashes):
        if not text:
            return ""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8") + np.uint64(1)
        hashes = scrambled((codes * powers(BASE, len(codes))).sum(dtype="u8", keepdims=True))
    short = (hashes >> np.uint64(32)).astype("u4")
    if len(short) > kept:
        # Enough candidates for `kept` distinct ones, unless the text repeats itself a lot.
        near = np.partition(short, min(len(short) - 1, 4 * kept))[min(len(short) - 1, 4 * kept)]
        at = np.flatnonzero(short <= max(int(near), ALWAYS - 1))
        if len(np.unique(short[at])) < kept:
            at = np.arange(len(short))
        short = short[at]
    values, first = np.unique(short, return_index=True)
    return short[np.sort(first[:max(kept, int(np.searchsorted(values, ALWAYS)))])].astype(">u4").tobytes().hex()


def resemblance(a: str | None, b: str | None, kept: int = KEPT) -> float | None:
    """How alike two fingerprints are, from 0 to 1: the share of the texts' joint anchors that
    both hold in the same order, estimated on the hashes up to which both fingerprints are complete."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    ours, theirs = ([s[i:i + 8] for i in range(0, len(s), 8)] for s in (a, b))
    # A fingerprint of fewer than `kept` anchors has all of its text's.
    full = min((max(*s, f"{ALWAYS - 1:08x}") for s in (ours, theirs) if len(s) >= kept), default="g")
    joint = {h for h in {*ours, *theirs} if h <= full}
    place = {h: i for i, h in enumerate(theirs)}
    chain: list[int] = []  # the smallest end of a rising run of each length
    for h in ours:
        if h in joint and (i := place.get(h)) is not None:
            at = bisect_left(chain, i)
            chain[at:at + 1] = [i]
    return len(chain) / len(joint) if joint else 0.0


def fingerprint(text: Column | str, k: int = K, inner: int = INNER, kept: int = KEPT) -> Column:
    """Fingerprint column of a text column; null counts as the empty text. Equal texts have
    equal fingerprints."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sketch(t, k, inner, kept))

    return of(F.coalesce(text, F.lit("")))


def likeness(a: Column | str, b: Column | str, kept: int = KEPT) -> Column:
    """Likeness column of two fingerprint columns, null where either is null."""
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([resemblance(x, y, kept) for x, y in zip(left, right)], dtype="float64")

    return of(a, b)


def compared(text: Column | str, *others: Column | str, k: int = K, inner: int = INNER, kept: int = KEPT) -> Column:
    """One struct for several text columns: fingerprints, of all in order, and likeness, of the
    first to each other. Texts pass through Python once; null counts as the empty text."""
    @F.pandas_udf("fingerprints array<string>, likeness array<double>")
    def of(*columns: pd.Series) -> pd.DataFrame:
        marks = [[sketch(t, k, inner, kept) for t in texts] for texts in zip(*columns)]
        return pd.DataFrame({"fingerprints": marks, "likeness": [[resemblance(m[0], other, kept) for other in m[1:]] for m in marks]})

    return of(*[F.coalesce(t, F.lit("")) for t in (text, *others)])
