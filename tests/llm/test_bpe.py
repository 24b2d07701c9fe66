import hashlib
import random

import pytest

from tests.llm.texts import SCHEMA, corpus
from vidpulse.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_digests_equal_the_plain_encoder(spark, ranks):
    rows = corpus() + [(900, "<|endoftext|> it's  \U0001f600 \t\n x" + "y z\n\n  " * 30000, None, None, 0)]
    found = bpe.token_digests(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 token_ids", "2 decoded"), ranks)
    sha = lambda x: hashlib.sha256(x).hexdigest()
    expected = []
    for row in rows:
        ids = bpe._encoding(ranks).encode_ordinary(row[1] or "")
        expected.append((row[0], len(ids), sha(" ".join(map(str, ids)).encode()), sha((row[1] or "").encode())))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_pieces_start_at_pretokens(ranks):
    rng = random.Random(1)
    encode = bpe._encoding(ranks).encode_ordinary
    for _ in range(300):
        text = "".join(rng.choices(["a", "bc", "'s", "'", " ", "  ", "\n", "1", "é", "!?", "x" * 30], k=rng.randint(0, 200)))
        cut = bpe.pieces(text, chunk=rng.randint(5, 40), overlap=rng.randint(1, 12))
        assert "".join(cut) == text
        assert [i for piece in cut for i in encode(piece)] == encode(text)


def test_no_rows(spark, ranks):
    assert bpe.token_digests(spark.createDataFrame([], SCHEMA), ranks).count() == 0
