import pyarrow as pa
import pytest

from tests.llm.texts import SCHEMA, WORD, corpus
from vidpulse.llm import ngram_join
from vidpulse.llm.ngram_join import near_copies


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    words = WORD.findall(fold(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, r in zip(group, rows):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    return sorted([(r[0], len(s), least.get(g)) for r, s, g in zip(rows, sets, group)], key=str)


def test_groups_equal_all_pairs(spark):
    for seed in (3, 4):
        rows = corpus(seed)
        docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 size", "2 component_id", "3 set_key")
        found = sorted([tuple(r) for r in near_copies(docs).collect()], key=str)
        assert found == brute_force(rows)


@pytest.mark.parametrize("steps", [0, 1])
def test_pairs_of_all_sizes_meet_without_centres(spark, monkeypatch, steps):
    """Fewer steps with centres leave more pairs to the last step, which compares within bands of sizes."""
    monkeypatch.setattr(ngram_join, "CENTRE_STEPS", steps)
    rows = [(i, " ".join(f"w{j}" for j in range(n)), "en", "s", n) for i, n in enumerate([4, 5, 8, 9, 10, 12, 50, 60, 63, 78, 97, 150])]
    assert sorted([tuple(r) for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect()], key=str) == brute_force(rows)


def test_a_block_sends_as_much_to_any_number_of_buckets():
    batch = pa.record_batch([pa.array([r[1] for r in corpus()], pa.string())], names=["text"])
    sent = [pa.Table.from_batches(ngram_join._send(iter([batch]), buckets)) for buckets in (1, 40, 50_000_000)]
    sizes = [sum(len(x) for c in ("docs", "hashes", "many", "counts") for x in t[c].to_pylist() if x) for t in sent]
    assert sizes[0] == sizes[1] == sizes[2]
    assert sent[2].num_rows <= sizes[2] / 8 + 1


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
