"""A quality classifier trained without hand-made labels.

Overlapping heuristics vote on every text: low quality, fine, or no opinion. How far each can
be trusted is estimated by expectation-maximisation from how often their votes agree, over all
documents at once: only the counts of vote patterns matter, and there are few of them. The
estimated chance that a text is fine then labels a bounded sample, on which a linear scorer
over hashed character patterns is trained. The scorer rates every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.plans.workspace import written

BUCKETS = 2_048
# Documents the scorer is trained on, chosen by a hash of their ids.
SAMPLE = 6_000
KEEP_FROM = 0.5
REGULARISATION = 0.1
LOW, FINE, NO_OPINION = 0, 1, 2


def measures(text: str) -> dict[str, float]:
    """Shares that the heuristics look at; all are 0 for a text without words."""
    words = text.split()
    n, visible = len(words) or 1, sum(map(len, words)) or 1
    codes = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), "<u2")
    upper = int(((codes >= 65) & (codes <= 90)).sum())
    letters = int((((codes | 32) >= 97) & ((codes | 32) <= 122)).sum() + (codes > 191).sum())
    return {
        "words": len(words),
        "capitals": upper / (letters or 1),
        "exclamations": text.count("!") / n,
        "symbols": sum(map(text.count, "#$%&*+<=>@\\^_`{|}~")) / visible,
        "bars": words.count("|") / n,
        "not_letters": 1 - min(1.0, letters / visible),
        "repeated": sum(a == b for a, b in zip(words, words[1:])) / n,
        "distinct": len(set(words)) / n,
        "stops": sum(map(text.count, ".?")) / n,
    }


# name: (is the text low quality?, is it fine?). With neither, the heuristic has no opinion.
HEURISTICS = {
    "shouts": (lambda m: m["capitals"] > 0.4, lambda m: False),
    "exclaims": (lambda m: m["exclamations"] > 0.3, lambda m: False),
    "symbols": (lambda m: m["symbols"] > 0.1, lambda m: False),
    "table": (lambda m: m["bars"] > 0.15, lambda m: False),
    "few_letters": (lambda m: m["not_letters"] > 0.2 and m["words"] > 10, lambda m: m["not_letters"] < 0.08),
    "stutters": (lambda m: m["repeated"] > 0.2, lambda m: False),
    "poor_vocabulary": (lambda m: m["distinct"] < 0.25 and m["words"] > 20, lambda m: m["distinct"] > 0.4),
    "sentences": (lambda m: False, lambda m: 0.02 < m["stops"] < 0.5 and m["capitals"] < 0.2),
}


def votes(m: dict[str, float]) -> str:
    """One digit per heuristic for a text's measures: LOW, FINE or NO_OPINION."""
    return "".join(str(LOW if low(m) else FINE if fine(m) else NO_OPINION) for low, fine in HEURISTICS.values())


def fit_votes(patterns: dict[str, int], rounds: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over counts of vote patterns.

    Returns the share of fine texts and, per heuristic, quality (0 low, 1 fine) and vote, how
    often texts of that quality get that vote. Starts from any vote for low quality being
    right, so that the two qualities keep their meaning."""
    counts = np.array([*patterns.values()], float)
    cast = np.array([[int(v) for v in p] for p in patterns], int).reshape(len(patterns), len(HEURISTICS))
    fine = np.where((cast == LOW).any(axis=1), 0.1, 0.9)
    onehot = np.eye(3)[cast]
    for _ in range(rounds):
        weight = np.stack([(1 - fine) * counts, fine * counts])
        rates = np.einsum("qp,phv->hqv", weight, onehot) + 0.01
        rates /= rates.sum(axis=2, keepdims=True)
        share = float((weight[1].sum() + 1) / (counts.sum() + 2))
        before, fine = fine, posterior(cast, share, rates)
        if np.abs(fine - before).max(initial=0) < 1e-9:
            break
    return share, rates


def posterior(cast: np.ndarray, share: float, rates: np.ndarray) -> np.ndarray:
    """The chance that texts with these votes are fine; having no opinion tells nothing."""
    told = np.log(rates)[np.arange(cast.shape[1]), :, cast] * (cast != NO_OPINION)[:, :, None]
    logs = told.sum(axis=1) + np.log([1 - share, share])
    return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -700, 700)))


# Character classes for patterns: letters, capitals, digits and white space count as one each,
# other characters as themselves.
CLASS = np.arange(256, dtype="u8")
CLASS[97:123], CLASS[65:91], CLASS[48:58], CLASS[128:], CLASS[[9, 10, 11, 12, 13, 32]] = 97, 65, 48, 97, 32


def hashed(text: str, m: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features: buckets and their weights. Every run of four characters counts by its
    classes, weighted by the root of its share of the text, and each measure by the tenth it
    falls in."""
    codes = CLASS[np.frombuffer(text.encode(), "u1")]
    grams = codes[:-3] | codes[1:-2] << np.uint64(8) | codes[2:-1] << np.uint64(16) | codes[3:] << np.uint64(24)
    gram_buckets = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 11)
    counts = np.sqrt(np.bincount(gram_buckets.astype("i8"), minlength=BUCKETS) / max(1, len(grams)))
    tenths = [(i * 31 + int(10 * min(1.0, m[k])) + 7) * 2_654_435_761 % 2**32 * BUCKETS >> 32
              for i, k in enumerate(k for k in m if k != "words")]
    np.add.at(counts, tenths, 1.0)
    at = np.flatnonzero(counts)
    return at, counts[at]


class Classifier(NamedTuple):
    """A fitted classifier: the label model's chances by votes, and the scorer."""

    fine: dict[str, float]
    weights: np.ndarray | None
    intercept: float

    def rated(self, text: str) -> Column:
        """votes, p_votes and score of a text column, as one struct; null counts as empty."""
        fine, weights, intercept = self

        @F.pandas_udf("votes string, p_votes double, score double")
        def rate(texts: pd.Series) -> pd.DataFrame:
            seen = [measures(t) for t in texts]
            cast = pd.Series([votes(m) for m in seen], dtype=object)
            chance = cast.map(fine).astype(float)
            if weights is None:
                score = chance
            else:
                sums = np.array([weights[at] @ x for at, x in map(hashed, texts, seen)], float)
                score = 1 / (1 + np.exp(-np.clip(sums + intercept, -700, 700)))
            return pd.DataFrame({"votes": cast, "p_votes": chance, "score": score})

        return rate(F.coalesce(text, F.lit("")))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Classifier:
    """Fit the label model to the votes on every document, and the scorer to its chances on about
    `sample` of them."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    @F.pandas_udf("string")
    def vote(column: pd.Series) -> pd.Series:
        return column.map(lambda t: votes(measures(t)))

    # At most three votes to the power of the number of heuristics.
    patterns = {r["votes"]: r["count"] for r in texts.groupBy(vote("text").alias("votes")).count().orderBy("votes").collect()}
    share, rates = fit_votes(patterns)
    cast = np.array([[int(v) for v in p] for p in patterns], int).reshape(len(patterns), len(HEURISTICS))
    fine = dict(zip(patterns, posterior(cast, share, rates).tolist()))
    return Classifier(fine, *train(texts, fine, sum(patterns.values()), sample))


def classify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE,
             keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per row of `docs`: `id_col`, votes, p_votes (the label model's chance that the
    text is fine), score (the trained scorer's) and keep (score >= `keep_from`).

    Null texts count as empty, and texts without words are scored like any other. Where the
    sample shows one quality only, the scorer can't be trained and the label model's chance is
    the score. Other columns are ignored.
    """
    rated = fit(docs, id_col, text_col, sample).rated(text_col)
    return docs.select(F.col(id_col), rated.alias("rated")).select(id_col, "rated.*", (F.col("rated.score") >= keep_from).alias("keep"))


def train(texts: DataFrame, fine: dict[str, float], total: int, sample: int) -> tuple[np.ndarray | None, float]:
    """Weights and intercept of the scorer, fitted to the label model's chances on about `sample`
    documents; each counts as fine and as low quality, weighted by its chance of being so."""
    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                m = measures(text)
                at, x = hashed(text, m)
                dense = np.zeros(BUCKETS)
                dense[at] = x
                chance = fine[votes(m)]
                rows += [(label, weight, dense) for label, weight in ((0.0, 1 - chance), (1.0, chance)) if weight > 0.001]
            yield pd.DataFrame(rows, columns=["label", "weight", "features"])

    chosen = texts.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / max(1, total)))
    rows = written(chosen.mapInPandas(features, "label double, weight double, features array<double>"), "quality-sample")
    if rows.select("label").distinct().count() < 2:
        return None, 0.0
    model = LogisticRegression(weightCol="weight", regParam=REGULARISATION, maxIter=40).fit(
        rows.select("label", "weight", array_to_vector("features").alias("features")))
    return model.coefficients.toArray(), float(model.intercept)
