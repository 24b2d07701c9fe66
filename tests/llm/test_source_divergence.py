import re
from collections import Counter, defaultdict

import pytest

from tests.llm.texts import SCHEMA, corpus
from vidpulse.llm.source_divergence import differences

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    out = []
    for lang, documents in spread.items():
        kept = sorted((t for t, n in documents.items() if n >= 10), key=str.encode)
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        together = sum(groups.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

        share, base = {s: shares(c) for s, c in groups.items()}, shares(together)
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in share.items():
            pairs = [(-sum(map(apart, p, q)), other.encode(), other) for other, q in share.items() if other != source]
            terms = [(-apart(a, b), t.encode(), t) for t, a, b in zip(kept, p, base) if groups[source][t] and a > b]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


def odd_rows():
    rows = corpus(7, 120)
    rows += [(900 + i, f"ÉCOLE École x{i} Zoo zoo_zoo\x00a", lang, f"s{i % 4}", 1) for i in range(24) for lang in ("en", "fr", None)]
    return rows + [(2000, None, "en", "empty", 0), (2001, "alone", "de", "s1", 1), (2002, None, "de", "s2", 1), (2003, "", "it", "s", 1)]


@pytest.mark.parametrize("room", [{}, {"held_postings": 50, "held_pairs": 3}])
def test_differences_equal_brute_force(spark, room):
    """Also with so little memory that tasks send many runs and sums."""
    rows = odd_rows()
    found = differences(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 rank", "'x' term", "2 value"), **room).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_no_documents(spark):
    assert differences(spark.createDataFrame([], SCHEMA)).count() == 0
