"""Byte-level BPE encoding and decoding of whole texts with a public rank file.

A long text is cut into overlapping chunks that are split into pre-tokens in parallel, each from an
arbitrary position. Where two neighbouring chunks agree on a pre-token boundary, everything after it
agrees too, so the text is cut there and its pieces are encoded apart. The ids are those of the
whole text. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, partial
from itertools import accumulate

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.hashing import slices

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters of a chunk, and by how many it reaches into the next.
CHUNK, OVERLAP = 1 << 16, 1 << 9
THREADS = 2


def read_ranks(folder: str | None = None, file: str = RANK_FILE) -> bytes:
    """The rank file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as ranks:
        return ranks.read()


@lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> list[bytes]:
    rows = [line.split() for line in ranks.splitlines() if line]
    tokens = [b""] * (1 + max(int(rank) for _, rank in rows))
    for token, rank in rows:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    by_token = {token: rank for rank, token in enumerate(_tokens(ranks)) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=by_token, special_tokens={})


def _boundaries(text: str, start: int, end: int, pattern: regex.Pattern = regex.compile(SPLIT_PATTERN)) -> list[int]:
    """Where pre-tokens start in text[start:end]; a cut at the end changes the length of the last one only."""
    return [start + match.start() for match in pattern.finditer(text[start:end], concurrent=True)]


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """Parts of a text that can be encoded apart: each begins at a pre-token of the whole text."""
    if len(text) <= chunk:
        return [text]
    starts = range(0, len(text), chunk)
    with ThreadPoolExecutor(THREADS) as pool:
        found = list(pool.map(lambda at: _boundaries(text, at, at + chunk + overlap), starts))
    cuts, sure = [0], found[0]
    for at, own in zip(starts[1:], found[1:]):
        # White space before a cut would be split in another way if the text ended there.
        common = set(own).intersection(x for x in sure if x >= at and not text[x - 1].isspace())
        if common:
            cuts.append(min(common))
            sure = [x for x in own if x >= cuts[-1]]
        else:  # one pre-token covers the overlap: go on from the last sure boundary
            sure = _boundaries(text, sure[-1], at + chunk + overlap)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def _encode(batches: Iterator[pa.RecordBatch], ranks: bytes, column: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(ranks)
    for batch in batches:
        for part in slices(batch, column):
            cut = [pieces(text or "") for text in part[column].to_pylist()]
            encoded = encoding.encode_ordinary_batch([piece for x in cut for piece in x], num_threads=THREADS)
            ends = [0, *accumulate(len(ids) for ids in encoded)]
            rows = [0, *accumulate(len(x) for x in cut)]
            ids = pa.ListArray.from_arrays(pa.array([ends[i] for i in rows], pa.int32()),
                                           pa.array([i for ids in encoded for i in ids], pa.int32()))
            yield pa.record_batch([*part.columns, ids], schema=schema)


def _decode(batches: Iterator[pa.RecordBatch], ranks: bytes, column: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    token = _tokens(ranks).__getitem__
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [b"".join(map(token, ids or ())) for ids in part[column].to_pylist()]
            yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], schema=schema)


def _with(df: DataFrame, function, ranks: bytes, column: str, name: str, kind: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    out = df.withColumn(name, F.lit(None).cast(kind))
    return df.mapInArrow(partial(function, ranks=ranks, column=column, schema=to_arrow_schema(out.schema)), out.schema)


def encode(df: DataFrame, ranks: bytes, column: str = "text", name: str = "token_ids") -> DataFrame:
    """Adds the token ids of a text column (null: none) as the last column; special tokens are plain text."""
    return _with(df.drop(name), _encode, ranks, column, name, "array<int>")


def decode(df: DataFrame, ranks: bytes, column: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Adds the bytes that a column of token ids stands for (null: no bytes) as the last column."""
    return _with(df.drop(name), _decode, ranks, column, name, "binary")


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: n_tokens, and SHA-256 digests of its ids (joined by spaces) and of the decoded bytes."""
    coded = decode(encode(documents.select("doc_id", F.col("text").cast("string")), ranks).drop("text"), ranks)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents of a folder."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_ranks())
