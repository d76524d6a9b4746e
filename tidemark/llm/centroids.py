"""K-means over whole-number vectors in Hilbert order, with zone maps that rule out far centroids for a block at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, saved, with_workers
from tidemark.llm.vectors import exact_dots, matrix, whole_vectors

#: Vectors in a block of the zone map.
BLOCK = 512
#: The curve runs through this many axes, with so many bits each.
AXES, BITS = 6, 10


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (whole numbers below 2**bits) on the Hilbert curve through all cells."""
    axes = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):  # undo the turns and mirrorings of each level's sub-cubes
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros_like(axes[0])
    for bit in range(1, bits):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    place = np.zeros_like(turned)
    for bit in reversed(range(bits)):
        for axis in axes:
            place = place << 1 | axis >> bit & 1
    return place


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which ``centroids`` can be nearest to a point of the box from ``low`` to ``high``; ascending.

    One is ruled out if even the box's corner that suits it best is nearer to the centroid
    closest to the box's middle.  Half a unit of margin covers the rounding of the box, since
    squared distances between the vectors are whole numbers.
    """
    norms = (centroids**2).sum(1)
    best = int(((centroids - (low + high) / 2) ** 2).sum(1).argmin())
    apart = centroids - centroids[best]
    gain = 2 * (np.maximum(apart, 0) @ high + np.minimum(apart, 0) @ low) + norms[best] - norms
    return np.flatnonzero(gain > -0.5 - 1e-12 * norms.max())


def in_zones(vectors: DataFrame, axes: np.ndarray, low: np.ndarray, high: np.ndarray) -> DataFrame:
    """``vectors`` along the Hilbert curve in blocks; the first row of a block has its box in ``zone``, low corner first.

    Boxes lie along the orthonormal ``axes``.  The curve takes the first of them, between
    ``low`` and ``high``.  Equal vectors may lie in several partitions.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = (matrix(batch.column(1)) @ axes[:AXES].T - low[:AXES]) / np.maximum(high - low, 1)[:AXES]
            cells = np.clip(at * (1 << BITS), 0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert(cells, BITS))], ["vec_id", "x", "place"])

    def boxed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = matrix(batch.column(1)) @ axes.T
            zones = [None] * batch.num_rows
            for at in range(0, batch.num_rows, BLOCK):
                block = turned[at : at + BLOCK]
                zones[at] = np.concatenate([block.min(0), block.max(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(zones, pa.list_(pa.float64()))], ["vec_id", "x", "zone"])

    along = saved(with_workers(vectors).mapInArrow(placed, f"vec_id {kind}, x array<long>, place long"))
    ordered = along.repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place").select("vec_id", "x")
    return saved(ordered.mapInArrow(boxed, f"vec_id {kind}, x array<long>, zone array<double>"))


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray) -> Iterator[tuple]:
    """(batch, vectors, cluster, squared distance) for each batch of rows in zones."""
    turned, norms, near = centroids @ axes.T, (centroids**2).sum(1), np.arange(len(centroids))
    for batch in batches:
        x = matrix(batch.column(1))
        cluster, distance = np.empty(len(x), np.int64), np.empty(len(x), np.int64)
        first = np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False))
        for a, b in zip([0, *first], [*first, len(x)]):
            if a < b:
                if batch.column(2)[int(a)].is_valid:  # else the block began in the batch before
                    near = candidates(*np.split(np.array(batch.column(2)[int(a)].as_py()), 2), turned)
                part = x[a:b]
                far = norms[near] - 2 * exact_dots(part, centroids[near])
                best = far.argmin(1)
                cluster[a:b] = near[best]
                distance[a:b] = far[np.arange(b - a), best] + (part**2).sum(1)
        yield batch, x, cluster, distance


def cluster_vectors(vectors: DataFrame, starts: list[list[int]], rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) of every row, final centroids) after ``rounds`` rounds of k-means.

    ``vectors`` has vec_id and x, longs as ``starts`` has.  Distances are squared and exact, ties go to the
    smaller number.  A round moves each centroid to the floor of its vectors' mean; one
    without vectors stays.  Only sums per cluster reach the driver.
    """
    centroids = np.array(starts, np.int64)
    _, _, axes = np.linalg.svd(centroids - centroids.mean(0))
    reach = centroids @ axes.T
    margin = np.ptp(reach, 0) / 4
    zones = in_zones(vectors, axes, reach.min(0) - margin, reach.max(0) + margin)
    width = centroids.shape[1]

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for _, x, cluster, _ in _nearest(batches, centroids, axes):
                order = cluster.argsort(kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                total[found] += np.add.reduceat(x[order], first)
                count += np.bincount(cluster, minlength=len(count))
            at = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(count[at]), pa.array(list(total[at]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

        parts = zones.mapInArrow(sums, "cluster long, n long, total array<long>")
        moved = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")).collect()
        centroids = centroids.copy()
        for row in moved:
            centroids[row.cluster] = [total // row.n for total in row.total]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _nearest(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return zones.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, folder: str, clusters: int = 40, size: int = 64, seed: int = 2) -> DataFrame:
    """Cluster, distance and inertia of every embedding with ``size`` sound components.

    The starting centroids are the vectors whose ids have the smallest salted SHA-256; rows
    without an id come last there.  With fewer vectors than clusters each is a start.
    Rows that repeat an id are vectors of their own.
    """
    vectors = whole_vectors(read(spark, folder, "embeddings")).filter(F.size("x") == size)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = [r.x for r in vectors.orderBy(drawn.asc_nulls_last(), "x").limit(clusters).collect()]
    if not starts:
        none = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return none.select("*", *[F.lit(0).cast("long").alias(c) for c in ("cluster_inertia", "inertia")], F.lit("").alias("centroid_sha256"))
    found, centroids = cluster_vectors(vectors, starts)
    found = saved(found)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(k, total, sum(inertia.values()), ",".join(map(str, centroids[k].tolist()))) for k, total in inertia.items()]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
