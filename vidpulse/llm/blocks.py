"""Blocks of rows for numpy work, and a two-way exchange of packed hashes between them.

A *block* is a bounded run of rows of one task. It is named by a tag made from its content, so a
task that is run again after an executor was lost names its blocks alike. Blocks send their
distinct hashes to buckets, packed as arrays; a bucket sees every block's copy of a hash and
answers the blocks. A block sends a hash once however many of its rows hold it, so a hash that
a third of all rows share still makes small groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.config import run_dir
from vidpulse.llm.hashing import mix, slices

#: Hashes in a bucket, and bytes of text in a block. They bound a task's memory, not the result.
BUCKET_HASHES = 400_000
BLOCK_BYTES = 4 << 20
#: Rows in a block at most, so that a row's number fits in 16 bits.
BLOCK_ROWS = 1 << 16
#: Rows that go to and from Python at once. Texts may be long, and both sides hold a batch in memory.
BATCH_ROWS = 1000


def store(df: DataFrame, name: str) -> DataFrame:
    """Writes a result to a new folder under the session's shared folder and reads it back."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Regroups a task's batches into blocks with about `size` bytes of text and at most BLOCK_ROWS rows."""
    held, total, rows = [], 0, 0
    for batch in batches:
        for long_part in slices(batch, column, size):
            for part in (long_part.slice(at, BLOCK_ROWS) for at in range(0, long_part.num_rows, BLOCK_ROWS)):
                if rows + part.num_rows > BLOCK_ROWS:
                    yield _joined(held)
                    held, total, rows = [], 0, 0
                held.append(part)
                rows += part.num_rows
                total += pc.sum(pc.binary_length(part[column])).as_py() or 0
                if total >= size:
                    yield _joined(held)
                    held, total, rows = [], 0, 0
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def bucket_count(hashes: int | None) -> int:
    """Buckets for a total number of hashes."""
    return (hashes or 0) // BUCKET_HASHES + 1


def filled_buckets(buckets: int, bits: int, *arrays: np.ndarray) -> Iterator[tuple[int, list[slice]]]:
    """The buckets that have hashes of any of the sorted arrays, each with its part of every array.

    Buckets are equal ranges of the space of `bits`-bit hashes, fewer than 2**32. Empty ones cost nothing, so a
    block does the same work however many buckets the whole input needs.
    """
    numbers = [((x >> np.uint64(bits - 32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64) for x in arrays]
    filled = np.unique(np.concatenate(numbers))
    cuts = [(np.searchsorted(x, filled).tolist(), np.searchsorted(x, filled, side="right").tolist()) for x in numbers]
    for i, bucket in enumerate(filled.tolist()):
        yield bucket, [slice(starts[i], ends[i]) for starts, ends in cuts]


def tag_of(keys: np.ndarray) -> int:
    """A name for a block from its rows' 64-bit keys and their order."""
    places = np.arange(1, len(keys) + 1, dtype=np.uint64)
    return int(np.bitwise_xor.reduce(mix(keys.astype(np.uint64) + mix(places))).astype(np.int64)) if len(keys) else 0


def packed(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def packed_places(places: np.ndarray) -> bytes:
    """Ascending 16-bit numbers as the gaps between them, low bytes before high ones: almost all of these are zero and compress away."""
    return np.diff(places, prepend=np.uint16(0)).astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes()


def places_of(data: bytes | None) -> np.ndarray:
    """The numbers packed by packed_places()."""
    gaps = np.frombuffer(data or b"", np.uint8).reshape(2, -1).T.copy().view("<u2").reshape(-1)
    return np.cumsum(gaps, dtype=np.uint16)


def packed48(hashes: np.ndarray) -> bytes:
    """The low 48 bits of each hash, in six bytes."""
    return np.ascontiguousarray(hashes.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def joined48(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """joined() for arrays packed by packed48()."""
    values = [x or b"" for x in column.to_pylist()]
    lengths = [len(x) // 6 for x in values]
    wide = np.zeros((sum(lengths), 8), np.uint8)
    wide[:, :6] = np.frombuffer(b"".join(values), np.uint8).reshape(-1, 6)
    return wide.reshape(-1).view("<u8"), np.repeat(np.arange(len(values)), lengths)


def joined(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed arrays, and for each value its row."""
    values = [np.frombuffer(x or b"", dtype) for x in column.to_pylist()]
    lengths = [len(x) for x in values]
    return (np.concatenate(values) if values else np.zeros(0, dtype)), np.repeat(np.arange(len(values)), lengths)


def batch_of(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


_VECTOR = pa.schema([("part", pa.int32()), ("branch", pa.int32()), ("numbers", pa.binary())])


def total_vector(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of the int64 vectors of length `size` that `count` makes of each task's rows.

    Tasks send them in 32 parts, which are summed in two steps; only the total reaches the driver.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.array_split(count(batches), 32)
        branch = TaskContext.get().partitionId() % 64
        yield pa.record_batch([list(range(32)), [branch] * 32, [packed(x) for x in parts]], schema=_VECTOR)

    def add(table: pa.Table) -> pa.Table:
        numbers = np.sum([np.frombuffer(x, np.int64) for x in table["numbers"].to_pylist()], axis=0)
        return pa.table([table["part"][:1], [0], [packed(numbers)]], schema=_VECTOR)

    ddl = "part int, branch int, numbers binary"
    sums = df.mapInArrow(send, ddl).groupBy("part", "branch").applyInArrow(add, ddl).groupBy("part").applyInArrow(add, ddl)
    rows = sorted(sums.collect(), key=lambda row: row["part"])
    return np.concatenate([np.frombuffer(r["numbers"], np.int64) for r in rows]) if rows else np.zeros(size, np.int64)


def complete_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """For rows sorted by an integer key: tables of whole groups, and where their groups start and end."""
    held, waiting = None, None
    for batch in _and_end(batches):
        if batch is not None and not batch.num_rows:
            continue
        waiting, batch = batch, waiting
        if batch is None:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        values, null = table[key].fill_null(0).to_numpy(), table[key].is_null().to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (null[1:] != null[:-1]), [True]]))
        if waiting is not None:  # the last group may go on in the next batch
            held, cuts = table.slice(cuts[-2]), cuts[:-1]
        if len(cuts) > 1:
            yield table.slice(0, cuts[-1]).combine_chunks(), cuts


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def connected(links: DataFrame) -> DataFrame:
    """Components of a graph: (node, component), the component named by its smallest node.

    `links` has columns a and b. Alternates the large-star and small-star steps: every node's
    neighbours are linked to the smallest one near it, until nothing changes. Each step is a
    pre-aggregated minimum and a join, so a node may have any number of neighbours.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = least.where("m < a").select("a", F.col("m").alias("b"))
        large = large.unionByName(own).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        edges = store(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
