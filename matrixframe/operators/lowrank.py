"""Low-rank factors of keyed matrices, by an iteration on a block of vectors.

The product of a matrix with a block of pseudorandom vectors leans towards its largest singular directions, and more so with
every further product with its transpose and itself in turn. Each product is a join and a sum over the cells, for all
matrices at once. Between products the vectors are made orthogonal by a small matrix that comes from their inner
products; only such small matrices, one for each matrix of the input, are ever solved on their own.

After each product it is known exactly how much of a matrix's squared norm the factors cover. A matrix has settled once
what further steps can still add no longer matters, judged by the last gain and by how fast gains can shrink.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matrixframe.operators.cells import drop_zeros
from matrixframe.session import stage_table

#: Vectors that are carried along beyond those wanted; they speed up the iteration.
SPARE_VECTORS = 10
#: The error aimed at: so many times the least one for the rank, plus this share of the matrix's norm.
ERROR_RATIO, ERROR_SHARE = 1.004, 3e-7
#: Rows of a block of vectors that are kept together.
BLOCK_ROWS = 1024


def _blocks(sums: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Vectors ``(keys, idx, x)`` packed into blocks ``(keys, idx, x, inner)`` with the inner products of their columns."""
    schema = ", ".join(f"{k} {sums.schema[k].dataType.simpleString()}" for k in keys)

    def pack(table: pa.Table) -> pa.Table:
        x = table.column("x").combine_chunks().flatten().to_numpy().reshape(-1, width)
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        return pa.table({
            **{k: table.column(k).slice(0, 1) for k in keys}, "idx": one(table.column("idx").to_numpy(), pa.int64()),
            "x": one(x.ravel(), pa.float64()), "inner": one((x.T @ x).ravel(), pa.float64()),
        })

    blocks = sums.withColumn("__block", F.floor(F.col("idx") / BLOCK_ROWS)).groupBy(*keys, "__block")
    return blocks.applyInArrow(pack, f"{schema}, idx array<long>, x array<double>, inner array<double>")


def next_step(inner: np.ndarray, rank: int, total: float, covered: float | None, gain: float | None) -> tuple[np.ndarray, np.ndarray, float, float | None, bool]:
    """What the inner products of a block say: the directions by size, what makes them orthogonal, and how far the iteration is.

    ``total`` is the matrix's squared norm; ``covered`` and ``gain`` are what the factors covered after the step before and what it had
    added, or None. Returns the new ones and whether the matrix has settled.
    """
    sizes, turn = np.linalg.eigh(inner)
    sizes, turn = np.maximum(sizes[::-1], 0), turn[:, ::-1]
    scale = np.where(sizes > 1e-15 * sizes[0], 1 / np.sqrt(np.maximum(sizes, 1e-300)), 0)
    now = float(sizes[:rank].sum())
    if covered is None:
        return turn, turn * scale, now, None, False
    new_gain, slack = max(now - covered, 0.0), ERROR_SHARE * total**0.5
    left = max(total - now, 0.0)
    if left**0.5 <= slack:
        return turn, turn * scale, now, new_gain, True
    if gain is None:
        return turn, turn * scale, now, new_gain, False
    # Gains shrink by the ratio of the directions just outside the block to the last one wanted, at first faster.
    ratio = min(max(new_gain / gain if gain > 0 else 0.0, sizes[-1] / max(sizes[rank - 1], 1e-300)), 0.97)
    least = max(left - new_gain * ratio / (1 - ratio), 0.0)
    return turn, turn * scale, now, new_gain, left**0.5 <= ERROR_RATIO * least**0.5 + slack


def _solved(blocks: DataFrame, state: DataFrame, keys: list[str], rank: int, width: int, first: bool) -> DataFrame:
    """For each matrix: what turns its new vectors into factors (``own``), the ones before (``other``), and into a basis (``basis``)."""
    inner = (
        blocks.select(*keys, F.posexplode("inner").alias("at", "p")).groupBy(*keys, "at").agg(F.sum("p").alias("p"))
        .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("at", "p"))).alias("inner"))
    )
    added = "own array<double>, other array<double>, basis array<double>, covered double, gain double, settled boolean"
    kept = [*keys, "total"]
    schema = ", ".join(f"{k} {state.schema[k].dataType.simpleString()}" for k in kept)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.select(["inner", "total", "covered", "gain", "basis"]).to_pylist():
                products = np.array([p["p"] for p in r["inner"]]).reshape(width, width)
                turn, basis, covered, gain, settled = next_step(products, rank, r["total"], None if first else r["covered"], r["gain"])
                before = np.array(r["basis"]).reshape(width, width) @ turn[:, :rank]
                found.append((turn[:, :rank].ravel(), before.ravel(), basis.ravel(), covered, gain, settled and not first))
            kinds = (*[pa.list_(pa.float64())] * 3, pa.float64(), pa.float64(), pa.bool_())
            yield pa.record_batch(
                [*(batch.column(c) for c in kept), *(pa.array([f[c] for f in found], t) for c, t in enumerate(kinds))],
                [*kept, "own", "other", "basis", "covered", "gain", "settled"],
            )

    return state.join(inner, keys).mapInArrow(rows, f"{schema}, {added}")


def _turned(blocks: DataFrame, turns: DataFrame, keys: list[str], width: int) -> DataFrame:
    """The vectors ``(keys, idx, x)`` of ``blocks`` times the small matrix ``turn`` of each key."""
    schema = ", ".join(f"{k} {blocks.schema[k].dataType.simpleString()}" for k in keys)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                idx, x, turn = (batch.column(c)[k].values for c in ("idx", "x", "turn"))
                y = x.to_numpy().reshape(-1, width) @ turn.to_numpy().reshape(width, -1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]), pa.array(y.ravel()))
                own = pa.array(np.full(len(y), k, np.int32))
                yield pa.record_batch([*(batch.column(c).take(own) for c in keys), idx, lists], [*keys, "idx", "x"])

    return blocks.select(*keys, "idx", "x").join(turns, keys).mapInArrow(rows, f"{schema}, idx long, x array<double>")


def low_rank_factors(m: DataFrame, keys: list[str], rank: int = 10) -> DataFrame:
    """``(keys, side, idx, factors)``: ``rank`` factors for each row (``side`` is 'row') and column ('col') with a non-zero cell.

    A cell is about the sum of the products of its row's and its column's factors. The root of the summed squared
    errors, absent cells counted as 0, is within about one per cent of the least that any matrix of this rank reaches. Matrices without a
    non-zero cell have no factors.
    """
    width = rank + SPARE_VECTORS
    cells = stage_table(drop_zeros(m.select(*keys, "i", "j", "v")), "matrix-cells")
    identity = F.lit(np.eye(width).ravel().tolist()).cast("array<double>")
    unknown = F.lit(None).cast("double")
    state = cells.groupBy(*keys).agg(F.sum(F.col("v") * F.col("v")).alias("total")).withColumns(
        {"covered": unknown, "gain": unknown, "basis": identity}
    )
    start = F.array(*[F.pmod(F.xxhash64("j", F.lit(c)), F.lit(2_000_003)) / 1_000_001 - 1 for c in range(width)])
    basis = cells.select(*keys, "j").distinct().select(*keys, F.col("j").alias("idx"), start.alias("x"))
    found, before, first, side, other = [], None, True, "i", "j"
    names = {"i": "row", "j": "col"}
    while True:
        products = cells.join(basis.withColumnRenamed("idx", other), [*keys, other])
        columns = [F.sum(F.col("v") * F.get("x", F.lit(c))).alias(f"x{c}") for c in range(width)]
        sums = products.groupBy(*keys, F.col(side).alias("idx")).agg(*columns)
        blocks = stage_table(_blocks(sums.select(*keys, "idx", F.array(*[f"x{c}" for c in range(width)]).alias("x")), keys, width), "vector-blocks")
        figures = stage_table(_solved(blocks, state, keys, rank, width, first), "small-matrices")
        settled = {r.settled for r in figures.select("settled").distinct().collect()}
        if True in settled:
            done = figures.where("settled")
            for part, turn, name in ((blocks, "own", names[side]), (before, "other", names[other])):
                found.append(_turned(part, done.select(*keys, F.col(turn).alias("turn")), keys, width).select(
                    *keys, F.lit(name).alias("side"), "idx", F.col("x").alias("factors")))
        state = figures.where("not settled")
        if False not in settled:
            break
        basis = _turned(blocks, state.select(*keys, F.col("basis").alias("turn")), keys, width)
        before, first, side, other = blocks, False, other, side
    if not found:  # no matrix has a cell
        return basis.select(*keys, F.lit("row").alias("side"), "idx", F.col("x").alias("factors"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
