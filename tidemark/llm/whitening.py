"""Principal components and whitening of embeddings, from cross-products counted exactly on bit planes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, saved, with_workers
from tidemark.llm.vectors import matrix, whole_vectors


def scatter(x: np.ndarray) -> np.ndarray:
    """x.T @ x of a long matrix, counted on bits.

    Each column is shifted to start at 0 and cut into bit planes, packed 64 rows to a word.
    The bits that two planes share, weighted by the planes' places, add up to the
    columns' products; the shifts are put back in at the end.
    """
    low = x.min(0)
    up = (x - low).astype(np.uint64)
    bits = max(1, int(up.max()).bit_length())
    rows, width = x.shape
    planes = np.zeros((width, bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((up >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=0).T
        planes[:, bit, : packed.shape[1]] = packed
    words = planes.view(np.uint64).reshape(width * bits, -1)
    weight = np.int64(1) << np.arange(bits)
    products = np.zeros((width, width), np.int64)
    for i in range(width):
        for bit in range(bits):
            shared = np.bitwise_count(words[i * bits :] & words[i * bits + bit]).sum(1, dtype=np.int64)
            products[i, i:] += shared.reshape(-1, bits) @ weight << bit
    products = np.triu(products) + np.triu(products, 1).T
    sums = up.sum(0, dtype=np.int64)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum over all rows of the numbers (long or double) that ``part`` gives for a matrix of some of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column(0)))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["at", "value"])

    value = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value"))
    found = rows.select("x").mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(value.alias("value")).collect()
    return [r.value for r in sorted(found, key=lambda r: r.at)]


@dataclass
class Whitening:
    """Principal components of ``n`` vectors with the per-dimension sums ``sums``; ``variances`` fall, ``axes`` are columns."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    def __post_init__(self) -> None:
        real = self.variances > self.total_variance * 1e-12
        self.scale = np.where(real, 1 / np.sqrt(np.where(real, self.variances, 1)), np.nan)
        self.whole, self.rest = (np.array(v, np.int64) for v in zip(*(divmod(s, self.n) for s in self.sums)))

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of each row; nan along a component without variance."""
        return ((x - self.whole) - self.rest / self.n) @ self.axes * self.scale


def fit_whitening(fitted: DataFrame, width: int, components: int) -> Whitening:
    """Components of the vectors ``x`` of ``fitted``, from exact sums; the covariance is centred in whole numbers."""
    totals = _summed(fitted, lambda x: np.concatenate([[len(x)], x.sum(0), scatter(x).ravel()]), "long")
    n, *totals = (int(v) for v in totals)
    sums, products = totals[:width], totals[width:]
    centred = [[(n * products[i * width + j] - sums[i] * sums[j]) / n**2 for j in range(width)] for i in range(width)]
    variances, axes = np.linalg.eigh(np.array(centred))
    keep = slice(None, -components - 1, -1)
    return Whitening(n, sums, variances[keep], axes[:, keep], sum(centred[i][i] for i in range(width)))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each vector's first whitened coordinates: (vec_id, component, n, deviation, whitened, explained, identity_error).

    ``vectors`` has vec_id and x, longs.  The model is fitted on each distinct x once, ``n`` in all, and
    applied to every row.  ``deviation`` is the exact sum of (n * x - S)**2, S being the sums over the
    fitted vectors.  ``explained`` is the component's share of the variance, and ``identity_error`` how far
    the covariance of the whitened vectors is from the identity.

    Vectors of another length than the commonest (of two, the longer) are left out.  A component without
    variance has null in ``whitened``.  What reaches the driver grows with the square of the
    vectors' length, not with their number.
    """
    lengths = vectors.groupBy(F.size("x").alias("width")).count().filter("width > 0")
    commonest = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    width = commonest.width if commonest else 0
    vectors = with_workers(vectors).filter(F.size("x") == width) if width else vectors.limit(0)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not width:
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    fitted = saved(vectors.select("x").distinct())
    model = fit_whitening(fitted, width, components)
    real = ~np.isnan(model.scale)

    def spread(x: np.ndarray) -> np.ndarray:
        along = model.project(x)[:, real]
        return (along.T @ along).ravel()

    found = np.array(_summed(fitted, spread, "double")).reshape(real.sum(), -1) / model.n if real.any() else np.zeros((0, 0))
    error = float(np.abs(found - np.eye(len(found))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            y = x - model.whole
            along = [[None if np.isnan(v) else v for v in row] for row in model.project(x).tolist()]
            columns = [pa.array((y**2).sum(1)), pa.array(y @ model.rest), pa.array(along, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["vec_id", "squares", "cross", "along"])

    rows = vectors.mapInArrow(run, f"vec_id {kind}, squares long, cross long, along array<double>")

    def exact(value: int) -> Column:
        return F.lit(str(value)).cast("decimal(38,0)")

    rest = sum(int(r) ** 2 for r in model.rest)
    deviation = exact(model.n**2) * F.col("squares") - exact(2 * model.n) * F.col("cross") + exact(rest)
    shares = F.array(*[F.lit(float(v / model.total_variance) if model.total_variance else None).cast("double") for v in model.variances])
    return rows.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("along").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened coordinates of every embedding with sound components."""
    found = whiten(whole_vectors(read(spark, folder, "embeddings")))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
