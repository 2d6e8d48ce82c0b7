"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

Executors reduce the centred vectors to one small triangular matrix by repeated
QR factorisation, so variances are never squared sums of the data and keep their
digits.  The driver takes that matrix apart (see ``bidiagonal``); its size
depends on the vectors' length only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.bidiagonal import largest_directions
from wickline.llm.common import staged

#: Grid values lie within this distance of the origin; farther ones count as that far.
_FARTHEST = 1 << 31
#: Triangles that one task stacks and reduces to a single one.
_FAN_IN = 64


def _on_grid(column: pa.Array, length: int | None, scale: int, origin: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and grid values of the whole finite vectors in ``column``, one pair for each length."""
    column = column.cast(pa.large_list(pa.float64()))
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for n in np.unique(sizes[sizes > 0]) if length is None else [length]:
        rows = np.flatnonzero(sizes == n)
        values = flat[starts[rows, None] + np.arange(n)]
        whole = np.isfinite(values).all(axis=1)
        grid = np.clip(np.floor(values[whole] * scale), -_FARTHEST, _FARTHEST).astype(np.int64) + origin
        yield rows[whole], grid


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, origin: int = 100_000) -> DataFrame:
    """Project vectors onto their strongest principal components, each scaled to variance 1.

    ``vectors`` has the columns ``vec_id`` and ``embedding`` (an array of
    numbers); other columns are ignored.  An entry c counts as
    floor(scale * c) + origin.  All vectors are learned from and projected,
    but those that are null or empty or hold a null or non-finite entry, and
    those of another length than most vectors have (of equally frequent
    lengths, the greatest counts).  Repeated rows and ids count as often as they occur.

    Returns a row for every vector and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (vectors), ``deviation`` (the exact sum
    of (n * x - S)**2 over the dimensions, S being their sums), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of ``whitened``, measured on all rows, is from the
    identity).  Directions without variance have no row; if all vectors are
    equal, or none is left, the result is empty.
    """
    rows = vectors.select("vec_id", "embedding")
    spark = rows.sparkSession

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for _, x in _on_grid(batch.column(0), None, scale, origin):
                if len(x):
                    seen = sums.setdefault(x.shape[1], [0, 0])
                    seen[0], seen[1] = seen[0] + len(x), seen[1] + x.sum(axis=0)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums), pa.array([n for n, _ in sums.values()]), pa.array([s.tolist() for _, s in sums.values()])],
                ["length", "n", "sums"])

    parts = staged(rows.select("embedding").mapInArrow(total, "length long, n long, sums array<long>"), "whitening")
    best = parts.groupBy("length").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    schema = ("vec_id " + rows.schema["vec_id"].dataType.simpleString()
              + ", component int, n long, deviation decimal(38,0), whitened double, explained double")
    nothing = spark.createDataFrame([], schema + ", identity_error double")
    if best is None:
        return nothing
    length, n = best["length"], best["n"]
    sums = [r[1] for r in parts.where(F.col("length") == length).select(F.posexplode("sums").alias("at", "s"))
            .groupBy("at").agg(F.sum(F.col("s").cast("decimal(38,0)"))).orderBy("at").collect()]
    middle = np.array([int(s) // n for s in sums])        # the mean is middle + rest / n
    rest = np.array([int(s) % n for s in sums])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, length))
        for batch in batches:
            for _, x in _on_grid(batch.column(0), length, scale, origin):
                triangle = np.linalg.qr(np.vstack([triangle, (x - middle) - rest / n]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()),
                                          pa.array([triangle.ravel().tolist()], pa.list_(pa.float64()))], ["node", "triangle"])

    def merge(table: pa.Table) -> pa.Table:
        stack = table.column("triangle").combine_chunks().flatten().to_numpy().reshape(-1, length)
        triangle = np.linalg.qr(stack, mode="r")
        return pa.table({"node": [table.column("node")[0].as_py() // _FAN_IN], "triangle": [triangle.ravel().tolist()]},
                        schema=pa.schema([("node", pa.int64()), ("triangle", pa.list_(pa.float64()))]))

    shape = "node long, triangle array<double>"
    triangles = staged(rows.select("embedding").mapInArrow(reduce, shape), "whitening")
    nodes = triangles.agg(F.max("node")).first()[0] + 1
    while nodes > 1:
        triangles = triangles.groupBy(F.floor(F.col("node") / _FAN_IN)).applyInArrow(merge, shape)
        nodes = -(-nodes // _FAN_IN)
    triangle = np.array(triangles.first()["triangle"]).reshape(-1, length)
    square = np.zeros((length, length))
    square[:len(triangle)] = triangle
    values, directions = largest_directions(square, components)
    if not len(values):
        return nothing
    onto = directions * (np.sqrt(n) / values)
    explained = values ** 2 / (triangle ** 2).sum()

    def project(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers, distances from ``middle`` and whitened values."""
        (kept, x), = _on_grid(column, length, scale, origin)
        x -= middle
        return kept, x, (x - rest / n) @ onto

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(values), len(values)))
        for batch in batches:
            w = project(batch.column(0))[2]
            gram += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(gram.size)), pa.array(gram.ravel())], ["at", "product"])

    grams = rows.select("embedding").mapInArrow(products, "at long, product double").groupBy("at").agg(F.sum("product"))
    covariance = np.array([r[1] for r in grams.orderBy("at").collect()]).reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())

    high, low = rest >> 20, rest & ((1 << 20) - 1)

    def deviations(x: np.ndarray) -> list[int]:
        """sum((n * x - rest)**2) of each row, in whole numbers of any size."""
        if np.abs(x).max(initial=0) < 1 << 20:
            squares, cross = (x * x).sum(axis=1), [(a << 20) + b for a, b in zip((x @ high).tolist(), (x @ low).tolist())]
        else:
            x = x.astype(object)
            squares, cross = (x * x).sum(axis=1), (x @ rest.astype(object)).tolist()
        own = sum(r * r for r in rest.tolist())
        return [n * n * int(s) - 2 * n * c + own for s, c in zip(squares, cross)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            kept, x, w = project(batch.column(1))
            repeated = pa.array(np.repeat(np.arange(len(kept)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(kept)).take(repeated),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(kept))),
                pa.array(np.full(len(repeated), n)),
                pa.array(deviations(x), pa.decimal128(38, 0)).take(repeated),
                pa.array(w.ravel()), pa.array(np.tile(explained, len(kept)))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(run, schema).withColumn("identity_error", F.lit(error))
