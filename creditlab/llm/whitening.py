"""Whitening of vectors: their strongest components, uncorrelated and scaled to unit variance.

Entries are rounded down to 1/256, so that sums of products are integers and the scatter matrix is
exact however the rows are dealt. Its characteristic polynomial is computed modulo many primes, one
task each, by reduction to Hessenberg form, and put together with the Chinese remainder theorem.
All its roots are real, so Descartes' rule of signs counts those above any bound exactly, which
isolates them. Components come from the null space at each root, by inverse iteration in long
decimals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.plans.workspace import written

STEPS = 256  # entries become whole numbers of 1/STEPS
COMPONENTS = 4
ROOT_BITS = 128  # binary places of the scatter matrix's eigenvalues
DIGITS = 80
LIMB = 2 ** 60


def steps(vector: str) -> Column:
    """The vector's entries as whole steps; null if it is null or has null or non-finite entries.
    Values beyond a long become the nearest long."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def scatter(points: DataFrame, dims: int) -> np.ndarray:
    """Sums of products of the columns of `points` (x), with a column of ones before the others: exact
    integers. Tasks send one partial sum per pair of columns."""
    def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            if len(batch):
                x = np.c_[np.ones(len(batch), "i8"), np.stack(batch["x"]).astype("i8")]
                largest = max(int(x.max()), -int(x.min()))
                # Doubles multiply small integers exactly.
                x = x.astype("f8" if len(x) * largest ** 2 < 2 ** 53 else object)
                product = x.T @ x
                total += product if product.dtype == object else product.astype("i8").astype(object)
        i, j = np.triu_indices(dims + 1)
        high, low = zip(*[divmod(int(v), LIMB) for v in total[i, j]])
        yield pd.DataFrame({"i": i, "j": j, "high": [Decimal(v) for v in high], "low": [Decimal(v) for v in low]})

    sums = np.zeros((dims + 1, dims + 1), object)
    partials = points.mapInPandas(partial, "i int, j int, high decimal(38,0), low decimal(38,0)")
    for r in partials.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():  # a row per pair of columns
        sums[r["i"], r["j"]] = sums[r["j"], r["i"]] = int(r["high"]) * LIMB + int(r["low"])
    return sums


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, lowest first, of det(x - matrix) modulo a prime below 2 ** 31."""
    h, d = (matrix % p).astype("i8"), len(matrix)
    for k in range(1, d - 1):
        rows = np.flatnonzero(h[k:, k - 1])
        if not len(rows):
            continue
        if rows[0]:
            swapped = [k, k + rows[0]], [k + rows[0], k]
            h[swapped[0]] = h[swapped[1]]
            h[:, swapped[0]] = h[:, swapped[1]]
        times = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - times[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * times % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), "i8")  # polynomials of the leading k x k parts
    minors[0, 0] = 1
    for k in range(1, d + 1):
        weights, below = h[:k, k - 1].copy(), 1
        for i in range(k - 2, -1, -1):
            below = below * int(h[i + 1, i]) % p
            weights[i] = weights[i] * below % p
        minors[k, 1:] = minors[k - 1, :-1]
        minors[k] = (minors[k] - (weights[:, None] * minors[:k] % p).sum(axis=0)) % p
    return minors[d]


def primes_below(top: int) -> Iterator[int]:
    """Primes from `top` (at most 2 ** 31, even) down."""
    for n in range(top - 1, 2, -2):
        odd = (n - 1) >> ((n - 1) & -(n - 1)).bit_length() - 1
        # Miller-Rabin with these bases is certain below 3 * 10 ** 9.
        if all(n == b or pow(b, odd, n) == 1 or any(pow(b, odd << i, n) == n - 1 for i in range((n - 1).bit_length() - odd.bit_length() + 1)) for b in (2, 3, 5, 7)):
            yield n


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients, lowest first, of det(x - matrix) for a symmetric matrix of integers without
    negative eigenvalues."""
    d = len(matrix)
    # The coefficients' absolute values add up to the product of (1 + eigenvalue).
    bound, product, primes = 2 * (2 + int(np.trace(matrix)) // d) ** d, 1, []
    for p in primes_below(2 ** 31):
        if product > bound:
            break
        primes.append(p)
        product *= p

    def residues(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "residue": [polynomial_modulo(matrix, int(p)) for p in batch["p"]]})

    asked = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 4 * spark.sparkContext.defaultParallelism))
    whole, product = np.zeros(d + 1, object), 1
    for r in asked.mapInPandas(residues, "p long, residue array<long>").collect():  # their number follows from the dimensions
        p = r["p"]
        whole += product * ((np.array(r["residue"], object) - whole) * pow(product, -1, p) % p)
        product *= p
    return [int(c) if 2 * c < product else int(c - product) for c in whole]


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The `count` largest roots, repeated ones as often as they occur, in units of 2 ** -bits, of a
    polynomial whose roots are all real and not negative."""
    d = len(polynomial) - 1
    scaled = [c << bits * (d - i) for i, c in enumerate(polynomial)]

    def above(bound: int) -> int:
        shifted = np.array([c * bound ** i for i, c in enumerate(scaled)] if bound else scaled, object)
        for i in range(d if bound else 0):  # from powers of x to powers of x - bound
            shifted[i:] = np.add.accumulate(shifted[i:][::-1])[::-1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def sign(at: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * at + c
        return (value > 0) - (value < 0)

    top = (-polynomial[d - 1] + 1) << bits  # the sum of all roots, and a little more
    seen, roots = {0: above(0), top: 0}, []
    for k in range(1, count + 1):
        if seen[0] < k:
            roots.append(0)
            continue
        low = max(a for a, n in seen.items() if n >= k)
        high = min(a for a, n in seen.items() if n < k)
        while high - low > 1 and seen[low] - seen[high] > 1:
            middle = (low + high) // 2
            seen[middle] = above(middle)
            low, high = (middle, high) if seen[middle] >= k else (low, middle)
        end = sign(high)
        while high - low > 1 and end:  # one root left: the polynomial changes its sign there
            middle = (low + high) // 2
            now = sign(middle)
            low, high, end = (middle, high, end) if now == -end else (low, middle, now)
        roots.append(high)
    return roots


def solve(matrix: np.ndarray, right: np.ndarray, least: Decimal) -> np.ndarray:
    """Gaussian elimination on decimals; pivots of zero become `least`."""
    a, d = np.c_[matrix, right], len(matrix)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or least
        a[k + 1:, k:] -= (a[k + 1:, k] / a[k, k])[:, None] * a[k, k:]
    for k in range(d - 1, -1, -1):
        a[k, d] = (a[k, d] - a[k, k + 1:d] @ a[k + 1:, d]) / a[k, k] if k < d - 1 else a[k, d] / a[k, k]
    return a[:, d]


def null_vectors(matrix: np.ndarray, roots: list[int], bits: int = ROOT_BITS) -> np.ndarray:
    """Orthogonal unit vectors, one row for each root, that `matrix` stretches by it."""
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.vectorize(Decimal, otypes=[object])(matrix)
        for k, root in enumerate(roots):
            shifted = exact.copy()
            shifted[np.diag_indices(len(matrix))] -= Decimal(root) / 2 ** bits
            vector = np.array([Decimal(v) for v in np.random.default_rng(k).normal(size=len(matrix))], object)
            for _ in range(3):
                vector = solve(shifted, vector, Decimal(10) ** (-DIGITS // 2))
                vector = vector / (vector @ vector).sqrt()
                for _ in range(2):  # equal roots share a null space
                    for other in found:
                        vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, "f8").reshape(len(roots), len(matrix))


@dataclass(frozen=True)
class Whitening:
    """What was fitted: the number of distinct points, their sums per dimension, and for each component
    a unit vector, its variance, and its share of all variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, points: DataFrame) -> DataFrame:
        """`points` (id, x) with `deviation` and `whitened`, one value per component; null for a
        component without variance."""
        n, mean = self.n, np.array([s / self.n if self.n else 0.0 for s in self.sums])
        wrapped = np.array([(s + 2 ** 63) % 2 ** 64 - 2 ** 63 for s in self.sums], "i8")
        scaled = self.components.T / np.sqrt(np.where(self.variances > 0, self.variances, np.nan))

        def project(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = np.stack(batch["x"]).astype("i8") if len(batch) else np.zeros((0, len(mean)), "i8")
                centred = x - mean
                # Longs wrap around, so a sum that fits is right whatever its parts were.
                with np.errstate(over="ignore"):
                    exact = ((n * x - wrapped) ** 2).sum(axis=1)
                fits = ((n * centred) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                values = [[None if np.isnan(v) else v for v in row] for row in (centred @ scaled).tolist()]
                yield pd.DataFrame({"id": batch["id"].astype("Int64"), "deviation": pd.Series(exact, dtype="Int64", index=batch.index).where(fits),
                                    "whitened": pd.Series(values, index=batch.index, dtype=object)})

        return points.select("id", "x").mapInPandas(project, "id long, deviation long, whitened array<double>")


def fit(distinct: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Fit on the rows of `distinct` (x: `dims` whole numbers)."""
    sums = scatter(distinct, dims)
    n, total = int(sums[0, 0]), [int(s) for s in sums[0, 1:]]
    matrix = n * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])  # n * n times the covariance
    roots = largest_roots(characteristic_polynomial(distinct.sparkSession, matrix), min(components, dims)) if dims else []
    trace = int(np.trace(matrix)) if dims else 0
    return Whitening(n, total, null_vectors(matrix, roots), np.array([root / (n * n << ROOT_BITS) for root in roots]),
                     np.array([root / (trace << ROOT_BITS) if trace else np.nan for root in roots]))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, strongest first: `id_col`, component (from 1), n, deviation,
    whitened, explained, identity_error.

    Fitted on each distinct vector once (n of them). deviation is n * n times the squared distance from
    the mean, in steps of 1/256, or null where that isn't a long; identity_error is how far the whitened
    vectors' covariance is from the identity. Left out are vectors that are null, hold null or non-finite
    entries, or have another length than most distinct ones (the longer, if two lengths tie). Where
    vectors don't vary in as many directions, the last components' whitened values are null.
    """
    points = vectors.select(F.col(id_col).alias("id"), steps(vector_col).alias("x")).where("x is not null")
    distinct = written(points.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = lengths["dims"] if lengths else 0
    alike = distinct.where(F.size("x") == dims)
    fitted = fit(alike, dims, components)
    varied = [i for i, v in enumerate(fitted.variances) if v > 0]
    whitened = fitted.apply(alike.select(F.lit(0).alias("id"), "x"))
    pairs = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i in varied for j in varied if i <= j]
    error = whitened.agg(F.array_max(F.array(*pairs)).alias("error")).first()["error"] if pairs else None
    rows = fitted.apply(points.where(F.size("x") == dims)).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    share = F.array(*[F.lit(None if np.isnan(e) else float(e)).cast("double") for e in fitted.explained])
    return rows.select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(share, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
