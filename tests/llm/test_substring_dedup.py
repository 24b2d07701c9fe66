import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import SCHEMA, WORD, corpus
from vidpulse.llm import blocks, substring_dedup


def brute_force(rows, size=20):
    seen, kept = set(), {}
    for _, doc_id, text in sorted({(r[0] is None, r[0] or 0, r[1] or "") for r in rows}):
        found, gone = WORD.findall(text), set()
        for i in range(len(found) - size + 1):
            window = tuple(found[i : i + size])
            if window in seen:
                gone |= set(range(i, i + size))
            seen.add(window)
        kept[doc_id, text] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return sorted([(r[0], *kept[r[0] or 0, r[1] or ""]) for r in rows], key=str)


@pytest.mark.parametrize("block", [3000, blocks.BLOCK_BYTES])
def test_kept_words_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "blocks", lambda b, c: blocks.blocks(b, c, block))
    rows = corpus(7)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 starts", "2 text_hash")
    found = sorted([tuple(r) for r in substring_dedup.without_repeats(docs).collect()], key=str)
    assert found == brute_force(rows)


@pytest.mark.parametrize("together", [True, False])
def test_hashes_that_differ_in_their_last_bits_are_no_repeat(monkeypatch, together):
    documents = pa.record_batch({"doc_id": [1, 2], "text_hash": [1, 2], "text": ["a " * 20, "b " * 20]})
    sent = []
    for part in [documents] if together else [documents[:1], documents[1:]]:
        hashes = np.uint64(5 << 40) + part["doc_id"].to_numpy().astype(np.uint64)
        monkeypatch.setattr(substring_dedup, "windows", lambda found, size: (hashes, np.arange(len(hashes)) * 20))
        sent += substring_dedup._send(iter([part]), 20, 20, 1)
    assert substring_dedup._later(pa.Table.from_batches(sent)).num_rows == 0


def test_no_documents(spark):
    assert substring_dedup.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
