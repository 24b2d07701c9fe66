import random

from tests.llm.texts import SCHEMA, WORD, corpus
from vidpulse.llm.line_dedup import cleaned_documents, without_repeated_runs


def brute_force(rows):
    """Lines that stand in a long line or in two consecutive lines found earlier."""
    documents = sorted({(r[0] is None, r[0] or 0, r[1]) for r in rows if r[1]})
    seen, kept = set(), {}
    for unnamed, doc_id, text in documents:
        split = text.split("\n")
        filled = [i for i, line in enumerate(split) if WORD.search(line)]
        drop = set()
        for a, b in zip(filled, [*filled[1:], None]):
            units = [(split[a],)] if len(WORD.findall(split[a])) >= 20 else []
            units += [(split[a], split[b])] if b is not None else []
            for unit in units:
                if unit in seen:
                    drop |= set(range(a, (b if len(unit) == 2 else a) + 1))
                seen.add(unit)
        kept[unnamed, doc_id, text] = "\n".join(x for i, x in enumerate(split) if i not in drop)
    return kept


def test_repeated_runs_go(spark):
    rng = random.Random(5)
    line = lambda: " ".join(rng.choices("abcdefgh", k=rng.choice([3, 4, 25])))
    shared = [[line() for _ in range(n)] for n in (1, 2, 3, 5, 9)]
    rows = corpus(count=20)
    for i in range(40):
        parts = [[line() for _ in range(rng.randint(0, 3))] + rng.choice(shared) for _ in range(3)]
        rows.append((1000 + i, "\n".join(x for part in parts for x in part), "en", "s", 1))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 runs", "2 text_hash", "3 gram")
    expected = brute_force(rows)
    cleaned = cleaned_documents(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)
    plain = {(r[0] is None, r[0] or 0): [] for r in rows}
    for r in cleaned.collect():
        plain[r.doc_id is None, r.doc_id or 0].append(r.text)
    wrong = 0
    for r in rows:
        own = plain[r[0] is None, r[0] or 0]
        wrong += (expected[r[0] is None, r[0] or 0, r[1]] if r[1] else r[1]) not in own
    assert wrong == 0


def test_two_short_lines_inside_other_text(spark):
    rows = []
    for i in range(100):
        rows += [(2 * i + j, f"a{i} {j}\nb{i} {j}\nshared {i}\nalso {i}\nc{i} {j}\nd{i} {j}", "", "", 1) for j in (0, 1)]
    cleaned = {r.doc_id: r.text for r in cleaned_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cleaned == {r[0]: r[1] if r[0] % 2 == 0 else "\n".join(x for x in r[1].split("\n") if x[0] in "bcd" or x[0] == "a" and x[1] != "l") for r in rows}


def test_counts_and_no_documents(spark):
    long_line = " ".join("abcdefghijklmnopqrstuvwxyz")
    rows = [(1, f"x\n{long_line}\ny", "", "", 1), (2, f"{long_line}\n\nz", "", "", 1), (3, None, "", "", 1)]
    found = without_repeated_runs(spark.createDataFrame(rows, SCHEMA)).orderBy("document.doc_id").collect()
    assert [(r.text, r.n_lines, r.n_removed) for r in found] == [(rows[0][1], 3, 0), ("\nz", 3, 1), (None, 0, 0)]
    assert cleaned_documents(spark.createDataFrame([], SCHEMA)).count() == 0
