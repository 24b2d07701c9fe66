"""Near-duplicate embeddings: pairs of one label with a cosine of at least 0.93, found by NN-descent.

1. Vectors within half the threshold's angle of a leader form a ball: they all link with each other,
   by the triangle inequality. A large group of near copies is then a few balls, not all its pairs.
2. NN-descent builds a neighbour graph of the balls. Lists start with neighbours along random
   projections; then the neighbours of a ball are compared with each other, and each keeps its
   nearest. A list that is full of near balls is enlarged, so none of these is pushed out. A ball with
   more than CROWD near ones leaves the descent: its vectors are compared with all of their label, block by
   block, which gives numbers of links and what connects them, not all pairs.
3. An audit compares a sample of balls with all others of their label. While they lack more than 1 % of
   their near balls on average, the descent goes on from more projections. If that doesn't suffice, or the
   sample has too few near balls to tell (where links are rare), all vectors are compared block by block as well.
4. Near balls are linked as wholes where the angles between them decide, vector by vector elsewhere.

Vectors that are null, zero or hold null or non-finite parts, and those without a label, link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.blocks import complete_groups, connected, store

LEAST_COSINE = 0.93
ANGLE = float(np.arccos(LEAST_COSINE))
#: Places of a neighbour list besides those of near balls.
NEIGHBOURS = 5
#: Near balls that a list holds at most; balls with more are compared with all others instead.
CROWD = 50
#: Neighbours taken on each side along a projection, and projections per attempt.
REACH, PROJECTIONS = 2, 3
DESCENTS, ATTEMPTS, LEAST_RECALL = 2, 4, 0.99
#: Balls that the audit compares with all others, and vectors that one task compares at once on each side.
AUDITED, CHUNK = 500, 2000
#: Near edges that the audit must find to judge the descent by them.
LEAST_EVIDENCE = 200
_LEADER_ROUNDS, _LEADER_BITS = 2, 8

_EDGE = "a long, b long, angle double"


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(np.einsum("ij,ij->i", a, b), -1.0, 1.0))


def _directions(seed: int, count: int, width: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((width, count))


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for label, vector in zip(batch["label"].to_pylist(), batch["embedding"].to_pylist()):
            unit = None
            if label is not None and vector and None not in vector:
                values = np.array(vector, np.float64)
                largest = np.abs(values).max()
                if np.isfinite(values).all() and largest > 0:
                    values /= largest
                    unit = (values / np.sqrt(values @ values)).tobytes()
            units.append(unit)
        yield pa.record_batch([batch["vec_id"], batch["label"], pa.array(units, pa.binary())], names=["vec_id", "label", "vector"])


def _by_width(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Vectors of different lengths apart."""
    width = pc.binary_length(batch["vector"])
    for value in pc.unique(width).to_pylist():
        yield batch.filter(pc.equal(width, value))


def _code(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _by_width(batch):
            vectors = _matrix(part["vector"])
            bits = vectors @ _directions(seed, _LEADER_BITS, vectors.shape[1]) > 0
            code = bits @ (1 << np.arange(_LEADER_BITS)) + (vectors.shape[1] << _LEADER_BITS)
            yield pa.record_batch([*part.columns, pa.array(code, pa.int64())], names=[*part.schema.names, "code"])


def _leader_angle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _by_width(batch):
            angle = _angles(_matrix(part["vector"]), _matrix(part["leader_vector"]))
            yield pa.record_batch([part["node"], part["leader"], pa.array(angle)], names=["node", "ball", "angle"])


def in_balls(nodes: DataFrame) -> DataFrame:
    """Puts every distinct vector (node, label, vector, n) into a ball: adds ball and its angle to the leader."""
    left, assigned = nodes, None
    for seed in range(_LEADER_ROUNDS):
        coded = left.mapInArrow(partial(_code, seed=seed), "node long, label long, vector binary, n long, code long")
        leader = coded.groupBy("label", "code").agg(F.min(F.struct("node", "vector")).alias("l"))
        leader = leader.select("label", "code", F.col("l.node").alias("leader"), F.col("l.vector").alias("leader_vector"))
        near = coded.join(leader, ["label", "code"]).where("node != leader").mapInArrow(_leader_angle, "node long, ball long, angle double")
        near = store(near.where(F.col("angle") <= ANGLE / 2 - 1e-7), "near-leaders")
        near = near.unionByName(near.select(F.col("ball").alias("node"), "ball", F.lit(0.0).alias("angle")).distinct())
        assigned = near if assigned is None else assigned.unionByName(near)
        left = left.join(near.select("node"), "node", "left_anti")
    return nodes.join(assigned, "node", "left").withColumns(
        {"ball": F.coalesce("ball", "node"), "angle": F.coalesce("angle", F.lit(0.0))})


def _project(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _by_width(batch):
            vectors = _matrix(part["vector"])
            place = vectors @ _directions(1000 + seed, 1, vectors.shape[1])[:, 0]
            yield pa.record_batch([part["ball"], part["label"], part["vector"], pa.array(place)], names=["ball", "label", "vector", "place"])


def _adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _by_width(batch):
            vectors, ball, label = _matrix(part["vector"]), part["ball"].to_numpy(), part["label"].to_numpy()
            for step in range(1, REACH + 1):
                same = label[:-step] == label[step:]
                yield _edges(ball[:-step][same], ball[step:][same], _angles(vectors[:-step][same], vectors[step:][same]))


def _edges(a: np.ndarray, b: np.ndarray, angle: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(angle, pa.float64())], names=["a", "b", "angle"])


def _nearest(edges: DataFrame, radii: DataFrame) -> DataFrame:
    """Per ball, its near balls and the nearest others: a, b, angle, near, farthest (angle of the last one), crowded."""
    edges = edges.select("a", "b", "angle").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "angle"))
    edges = edges.where("a != b").groupBy("a", "b").agg(F.min("angle").alias("angle"))
    edges = edges.join(radii.toDF("a", "ra"), "a").join(radii.toDF("b", "rb"), "b")
    edges = edges.withColumn("near", F.col("angle") <= ANGLE + F.col("ra") + F.col("rb") + 1e-7)
    place = F.row_number().over(Window.partitionBy("a", "near").orderBy("angle", "b"))
    edges = edges.withColumn("place", place)
    crowded = F.max(F.col("near") & (F.col("place") > CROWD)).over(Window.partitionBy("a"))
    edges = edges.withColumn("crowded", crowded).where(f"place <= if(near, {CROWD}, {NEIGHBOURS})")
    farthest = F.max("angle").over(Window.partitionBy("a"))
    return edges.select("a", "b", "angle", "near", "ra", "rb", farthest.alias("farthest"), "crowded")


def _uncrowded(lists: DataFrame, radii: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lists and the radii without crowded balls."""
    crowded = lists.where("crowded").select(F.col("a").alias("ball")).distinct()
    if crowded.isEmpty():
        return lists, radii
    radii = store(radii.join(crowded, "ball", "left_anti"), "uncrowded")
    return _among(lists, radii), radii


def _among(edges: DataFrame, balls: DataFrame) -> DataFrame:
    """The edges with both ends among the given balls."""
    for end in ("a", "b"):
        edges = edges.join(balls.select(F.col("ball").alias(end)), end, "left_semi")
    return edges


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the neighbours of each ball with each other; keeps pairs that one of both would list."""
    for table, cuts in complete_groups(batches, "a"):
        vectors, ball, farthest = table["vector"].to_pylist(), table["b"].to_numpy(), table["b_farthest"].to_numpy()
        out = []
        for x, y in zip(cuts, cuts[1:]):
            if y - x > 1 and len({len(v) for v in vectors[x:y]}) == 1:
                own = np.frombuffer(b"".join(vectors[x:y]), np.float64).reshape(y - x, -1)
                angle = np.arccos(np.clip(own @ own.T, -1.0, 1.0))
                i, j = np.nonzero(np.triu(angle < np.maximum.outer(farthest[x:y], farthest[x:y]), 1))
                out.append((ball[x + i], ball[x + j], angle[i, j]))
        if out:
            yield _edges(*(np.concatenate(c) for c in zip(*out)))


def _audit(batches: Iterator[pa.RecordBatch], sample: list[tuple]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _by_width(batch):
            vectors, ball, label, radius = _matrix(part["vector"]), *(part[c].to_numpy() for c in ("ball", "label", "radius"))
            for own, own_label, vector, own_radius in sample:
                query = np.frombuffer(vector, np.float64)
                if len(query) == vectors.shape[1]:
                    angle = np.arccos(np.clip(vectors @ query, -1.0, 1.0))
                    near = (angle <= ANGLE + radius + own_radius) & (label == own_label) & (ball != own)
                    if near.any():
                        yield _edges(np.full(near.sum(), own), ball[near], angle[near])


def _recall(wanted: DataFrame, lists: DataFrame) -> float:
    """The share of its wanted edges that a ball has in its list, averaged over balls, so that a dense group doesn't outweigh pairs.

    1 if no edges are wanted: near_balls() asks only where there is enough to go by.
    """
    found = wanted.select("a", "b").join(lists.select("a", "b", F.lit(1).alias("found")), ["a", "b"], "left")
    share = found.groupBy("a").agg((F.count("found") / F.count("*")).alias("share")).agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share


def near_balls(balls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of balls (both ways) whose vectors may link: a, b, angle, ra, rb; and the balls in no pair that are left to compare with all."""
    radii = balls.select("ball", "radius")
    sample = [tuple(r) for r in balls.orderBy(F.xxhash64("ball")).limit(AUDITED).select("ball", "label", "vector", "radius").collect()]
    wanted = store(balls.mapInArrow(partial(_audit, sample=sample), _EDGE), "audit")
    all_by_block = wanted.limit(0).select("a", "b", "angle", F.lit(0.0).alias("ra"), F.lit(0.0).alias("rb")), balls.select("ball")
    if wanted.count() < LEAST_EVIDENCE:
        return all_by_block
    edges = None
    for attempt in range(ATTEMPTS):
        for i in range(PROJECTIONS):
            placed = balls.mapInArrow(partial(_project, seed=attempt * PROJECTIONS + i), "ball long, label long, vector binary, place double")
            placed = placed.repartitionByRange("label", "place").sortWithinPartitions("label", "place")
            beside = placed.mapInArrow(_adjacent, _EDGE)
            edges = beside if edges is None else edges.select("a", "b", "angle").unionByName(beside)
        lists, radii = _uncrowded(store(_nearest(edges, radii), "neighbours"), radii)
        for _ in range(DESCENTS):
            farthest = lists.groupBy("a").agg(F.first("farthest").alias("b_farthest")).withColumnRenamed("a", "b")
            members = lists.select("a", "b").join(balls.select(F.col("ball").alias("b"), "vector"), "b").join(farthest, "b")
            met = members.repartition("a").sortWithinPartitions("a").mapInArrow(_introduce, _EDGE)
            lists = store(_nearest(lists.select("a", "b", "angle").unionByName(met), radii), "neighbours")
            lists, radii = _uncrowded(lists, radii)
        if _recall(_among(wanted, radii), lists) >= LEAST_RECALL:
            break
        edges = lists
    else:
        return all_by_block
    return lists.where("near").select("a", "b", "angle", "ra", "rb"), balls.select("ball").join(radii, "ball", "left_anti")


def _compare(table: pa.Table) -> pa.Table:
    """The vectors of two balls against each other: a, b, node (of ball a), links (vectors of ball b)."""
    first, second = (table.filter(pc.equal(table["side"], side)) for side in (0, 1))
    links = np.zeros(first.num_rows, np.int64)
    if first.num_rows and second.num_rows:
        links += (_matrix(first["vector"]) @ _matrix(second["vector"]).T >= LEAST_COSINE) @ second["n"].to_numpy()
    return first.select(["a", "b", "node"]).append_column("links", pa.array(links))


def _compared(pairs: DataFrame, members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links of the vectors of ball a with those of ball b, in chunks of both."""
    chunks = sizes.select("ball", F.ceil(F.col("nodes") / CHUNK).alias("chunks"))
    pairs = pairs.join(chunks.toDF("a", "ca"), "a").join(chunks.toDF("b", "cb"), "b").select(
        "a", "b", "ca", "cb", F.explode(F.sequence(F.lit(0), F.col("ca") - 1)).alias("i")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("cb") - 1)).alias("j"))
    members = members.select(F.col("ball"), "node", "vector", "n")
    sides = []
    for side, (key, count, chunk) in enumerate((("a", "ca", "i"), ("b", "cb", "j"))):
        match = (F.col(key) == F.col("ball")) & (F.pmod(F.xxhash64("node"), F.col(count)) == F.col(chunk))
        sides.append(pairs.join(members, match).select("a", "b", "i", "j", F.lit(side).alias("side"), "node", "vector", "n"))
    found = sides[0].unionByName(sides[1]).groupBy("a", "b", "i", "j").applyInArrow(_compare, "a long, b long, node long, links long")
    return found.where("links > 0")


def _groups(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links between rows and columns: the first row of the connected group of each row and column (-1: no link)."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for start in np.flatnonzero(links.any(axis=1)):
        new = np.array([start] if rows[start] < 0 else [], np.int64)
        while len(new):
            rows[new] = start
            met = np.flatnonzero(links[new].any(axis=0) & (columns < 0))
            columns[met] = start
            new = np.flatnonzero(links[:, met].any(axis=1) & (rows < 0))
    return rows, columns


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links between a block of crowded vectors and one of any: a (own ball), b (a ball of the same group), node, links."""
    first, second = (table.filter(pc.equal(table["side"], side)) for side in (0, 1))
    out = [pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "node", "links")})]
    if first.num_rows and second.num_rows:
        balls = [side["ball"].to_numpy() for side in (first, second)]
        links = (_matrix(first["vector"]) @ _matrix(second["vector"]).T >= LEAST_COSINE) & (balls[0][:, None] != balls[1])
        # Two crowded vectors also meet with their sides swapped, so the second one isn't counted here.
        counts = links @ second["n"].to_numpy(), (first["n"].to_numpy() @ links) * ~second["crowded"].to_numpy()
        for side, ball, group, count in zip((first, second), balls, _groups(links), counts):
            own = group >= 0
            out.append(pa.table({"a": ball[own], "b": balls[0][group[own]], "node": side["node"].to_numpy()[own], "links": count[own]}))
    return pa.concat_tables(out)


def _compared_with_all(crowded: DataFrame, members: DataFrame) -> DataFrame:
    """Links of the vectors of crowded balls with all vectors of their label outside their ball, in blocks of both."""
    rows = members.join(crowded.select("ball", F.lit(True).alias("crowded")), "ball", "left").select(
        "label", F.octet_length("vector").alias("width"), "ball", "node", "vector", "n", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    blocks = rows.groupBy("label", "width").agg(F.ceil(F.count_if("crowded") / CHUNK).alias("ca"), F.ceil(F.count("*") / CHUNK).alias("cb"))
    rows = rows.join(blocks.where("ca > 0"), ["label", "width"])
    sides = []
    for side, (own, other, count, others) in enumerate((("i", "j", "ca", "cb"), ("j", "i", "cb", "ca"))):
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))
        sides.append((rows if side else rows.where("crowded")).select(
            "label", "width", "ball", "node", "vector", "n", "crowded", F.lit(side).alias("side"),
            F.pmod(F.xxhash64("node"), F.col(count)).alias(own), every.alias(other)))
    return sides[0].unionByName(sides[1]).groupBy("label", "width", "i", "j").applyInArrow(_compare_blocks, "a long, b long, node long, links long")


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors linked directly), component_id, kept.

    Needs vec_id, label and embedding. component_id is the smallest vec_id reachable by links; a row is
    kept if that is its own. A row without a vec_id isn't kept unless its whole group has none.
    """
    plain = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    rows = plain.mapInArrow(_unit, "vec_id long, label long, vector binary")
    rows = store(rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))), "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("n"))
    members = store(in_balls(store(nodes, "nodes")), "balls")
    sizes = members.groupBy("ball").agg(F.max("angle").alias("radius"), F.sum("n").alias("n"), F.count("*").alias("nodes"))
    balls = store(members.where("node = ball").select("ball", "label", "vector").join(sizes, "ball").select("ball", "label", "vector", "radius", "n"), "centres")
    pairs, crowded = near_balls(balls)
    pairs = store(pairs, "near-balls")
    whole = F.col("angle") + F.col("ra") + F.col("rb") <= ANGLE - 1e-7
    counted = pairs.where(whole).join(balls.select(F.col("ball").alias("b"), "n"), "b")
    single = _compared(pairs.where(~whole).select("a", "b"), members, sizes).select("a", "b", "node", "links")
    single = store(single.unionByName(_compared_with_all(crowded, members)), "single-links")
    by_ball = counted.groupBy("a").agg(F.sum("n").alias("others")).withColumnRenamed("a", "ball")
    by_node = single.groupBy("node").agg(F.sum("links").alias("some"))
    groups = connected(counted.select("a", "b").unionByName(single.select("a", "b")))
    found = members.select("node", "ball").join(sizes.select("ball", "n"), "ball").join(by_ball, "ball", "left").join(by_node, "node", "left")
    found = found.join(groups.withColumnRenamed("node", "ball"), "ball", "left").select(
        "node", F.coalesce("component", "ball").alias("group"),
        (F.col("n") - 1 + F.coalesce("others", F.lit(0)) + F.coalesce("some", F.lit(0))).alias("links"))
    labelled = rows.select("vec_id", "node").join(found, "node", "left")
    firsts = labelled.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("first_id"))
    component = F.when(F.col("group").isNull(), F.col("vec_id")).otherwise(F.col("first_id"))
    return labelled.join(firsts, "group", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings of a folder."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
