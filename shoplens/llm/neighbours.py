"""Approximate nearest neighbours over a graph refined by NN-descent.

Equal vectors share one node.  A first graph links near vectors inside small blocks of
several random orderings.  NN-descent then improves it: around each node, the nodes that
link to it or from it are compared with each other, since neighbours of neighbours are
likely neighbours.  A query walks the graph greedily from its start nodes, always
opening the nearest unopened nodes, until none of the best is left unopened.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

DEGREE = 32
ORDERINGS = 8
BLOCK = 1024
ROUNDS = 6
LEAST_NEW = 0.1
BEAM = 192
START_NODES = 64
LOCAL = 128
OFFERS = 10


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without null, zero, empty or non-finite vectors and null ids.

    Vectors of another length than most take no part either.
    """
    x = F.col("embedding")
    fine = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long"), "embedding")
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual[0] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _nearest(ids: np.ndarray, x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's ``count`` nearest others: from, to, squared distance."""
    gap = _squares(x, x)
    np.fill_diagonal(gap, np.inf)
    count = min(count, len(ids) - 1)
    to = np.argpartition(gap, count - 1, axis=1)[:, :count] if count > 0 else np.empty((len(ids), 0), int)
    return np.repeat(ids, to.shape[1]), ids[to].ravel(), np.take_along_axis(gap, to, 1).ravel()


LINKS = "node long, other long, gap double"


def _links(parts: list[tuple]) -> pa.RecordBatch:
    node, other, gap = (np.concatenate(c) for c in zip(*parts))
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(gap.astype(float))], ["node", "other", "gap"])


def _closest(links: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` nearest distinct others of each node; a link is new if all its rows are."""
    best = links.repartition("node").groupBy("node", "other").agg(F.min("gap").alias("gap"), F.min("new").alias("new"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("gap", "other"))
    return best.withColumn("rank", rank).where(F.col("rank") <= degree).drop("rank")


def first_graph(nodes: DataFrame, degree: int = DEGREE, seed: int = 5) -> DataFrame:
    """Links inside blocks of neighbours in random orderings of ``nodes`` (node, x).

    All orderings are sorted together, as ranges of one table.
    """
    total = nodes.count()
    width = len((nodes.select("x").first() or [[]])[0])
    bits = max(0, ceil(log2(max(total, 1) / BLOCK)))
    planes = np.random.default_rng(seed).normal(size=(ORDERINGS, bits + 1, width)).astype(np.float32)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            for n, ordering in enumerate(planes):
                side = x @ ordering.T
                cell = (side[:, 1:] > 0) @ (1 << np.arange(bits, dtype=np.int64)) + (n << bits)
                columns = [*batch.columns, pa.array(cell.astype(np.int64)), pa.array(side[:, 0].astype(np.float64))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "x", "cell", "side"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = batch.column(0).to_numpy(), _matrix(batch.column(1))
            edges = np.flatnonzero(np.diff(batch.column(2).to_numpy() >> bits)) + 1  # a block holds one ordering
            for lo, hi in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
                for at in range(lo, hi, BLOCK):
                    at = max(lo, min(at, hi - BLOCK))
                    end = min(hi, at + BLOCK)
                    yield _links([_nearest(ids[at:end], x[at:end], OFFERS)])

    schema = f"node long, x {nodes.schema['x'].dataType.simpleString()}, cell long, side double"
    placed = nodes.select("node", "x").mapInArrow(places, schema)
    placed = placed.repartitionByRange("cell", "side").sortWithinPartitions("cell", "side")
    links = placed.select("node", "x", "cell").mapInArrow(blocks, LINKS)
    return saved(_closest(links.withColumn("new", F.lit(True)), degree), "graph")


def _compare_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (centre, node, x, reach) sorted by centre: nearest others among those around a centre.

    Only links shorter than the node's reach, its longest present one, are offered.
    """
    held: list[tuple] = []
    rest: tuple | None = None

    def compare(centre: np.ndarray, ids: np.ndarray, x: np.ndarray, reach: np.ndarray) -> Iterator[tuple]:
        edges = np.flatnonzero(np.diff(centre)) + 1
        for lo, hi in zip([0, *edges.tolist()], [*edges.tolist(), len(centre)]):
            for at in range(lo, hi, LOCAL):  # much-linked centres are compared in blocks
                end = min(hi, at + LOCAL)
                if end - at > 1:
                    node, other, gap = _nearest(ids[at:end], x[at:end], OFFERS)
                    shorter = gap < np.repeat(reach[at:end], len(gap) // (end - at))
                    yield node[shorter], other[shorter], gap[shorter]

    for batch in batches:
        now = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2)), batch.column(3).to_numpy())
        if rest is not None and len(rest[0]):
            now = tuple(np.concatenate(c) for c in zip(rest, now))
        if not len(now[0]):
            continue
        whole = int(np.searchsorted(now[0], now[0][-1]))
        whole = whole if len(now[0]) - whole < 100 * LOCAL else len(now[0])
        held = list(compare(*(c[:whole] for c in now)))
        rest = tuple(c[whole:] for c in now)
        if held:
            yield _links(held)
    if rest is not None and (held := list(compare(*rest))):
        yield _links(held)


def nn_descent(nodes: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """Graph (node, other, gap) of near neighbours of ``nodes`` (node, x), improved round by round.

    Stops when a round replaces only a small share of the links.
    """
    graph = first_graph(nodes, degree)
    for _ in range(rounds):
        full = F.when(F.count("*") == degree, F.max("gap")).otherwise(float("inf"))
        placed = nodes.select("node", "x").join(graph.groupBy("node").agg(full.alias("reach")), "node")
        around = graph.select(F.col("node").alias("centre"), F.col("other").alias("node"))
        around = around.union(graph.select(F.col("other"), F.col("node"))).distinct()
        around = around.join(placed, "node").select("centre", "node", "x", "reach")
        offers = around.repartition("centre").sortWithinPartitions("centre").mapInArrow(_compare_around, LINKS)
        links = graph.withColumn("new", F.lit(False)).union(offers.withColumn("new", F.lit(True)))
        graph = saved(_closest(links, degree), "graph")
        if (graph.agg(F.avg(F.col("new").cast("int"))).first()[0] or 0) < LEAST_NEW:
            break
    return graph


def _distance(a: Column, b: Column) -> Column:
    square = F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), F.lit(2.0)))
    return F.sqrt(F.aggregate(square, F.lit(0.0), lambda s, v: s + v))


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """(query_id, node, distance): the best nodes a greedy search reaches from each query (query_id, q).

    A query whose vector is a node starts there, any other at a few fixed nodes.
    """
    starts = nodes.orderBy(F.xxhash64("node")).limit(START_NODES).agg(F.collect_list("node").alias("starts"))
    same = queries.join(nodes.select("node", F.col("x").alias("q")), "q", "left")
    fixed = F.array(*map(F.lit, starts.first()[0])).cast("array<long>")
    entry = F.when(F.col("node").isNull(), fixed).otherwise(F.array("node"))
    new = same.select("query_id", F.explode(entry).alias("node"))
    state = None
    best = Window.partitionBy("query_id").orderBy("distance", "node")
    ways = graph.select("node", "other")
    ways = saved(ways.union(ways.select("other", "node")), "ways")  # links lead both ways
    while True:
        measured = new.join(nodes, "node").join(queries, "query_id")
        measured = measured.select("query_id", "node", _distance(F.col("x"), F.col("q")).alias("distance"), F.lit(False).alias("opened"))
        state = measured if state is None else state.withColumn("opened", F.lit(True)).union(measured)
        state = saved(state.withColumn("r", F.row_number().over(best)).where(F.col("r") <= beam).drop("r"), "beam")
        unopened = state.where("not opened")
        if unopened.isEmpty():
            return state.select("query_id", "node", "distance")
        new = unopened.select("query_id", "node").join(ways, "node").select("query_id", F.col("other").alias("node")).distinct()
        new = new.join(state, ["query_id", "node"], "left_anti")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest found of each query row.

    Both tables have vec_id and embedding; ``score`` is the Euclidean distance in
    double precision, ties go to the smaller vec_id, and a query never finds its own
    id.  Vectors that can't be compared take no part (see ``usable_vectors``); of rows
    that repeat an id with the same vector one counts.
    """
    rows = saved(usable_vectors(vectors).distinct(), "vectors")
    nodes = saved(rows.groupBy(F.col("embedding").alias("x")).agg(F.min("vec_id").alias("node")).select("node", "x"), "nodes")
    asked = saved(usable_vectors(queries).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("q")), "queries")
    found = search_graph(nn_descent(nodes), nodes, asked)
    # of equal vectors only the smallest ids can be among the nearest
    same = rows.join(nodes.withColumnRenamed("x", "embedding"), "embedding")
    rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    same = same.select("node", "vec_id").withColumn("r", rank).where(F.col("r") <= count + 1)
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    found = found.join(same, "node").where("vec_id <> query_id").withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", F.col("distance").alias("score"))
