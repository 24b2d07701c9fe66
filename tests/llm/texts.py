"""Small made-up documents for the tests, with odd rows among them."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int = 3, count: int = 60) -> list[tuple]:
    """Rows (doc_id, text, lang, source, n_chars): random prose, copies, shared passages and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgéü", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = prose(60)
    texts: list[str | None] = []
    for i in range(count):
        text = "\n".join(prose(rng.randint(3, 40)) for _ in range(rng.randint(1, 6)))
        if i % 5 == 0:
            text += "\n" + passage + "\n" + prose(9)
        texts.append(text)
    for i in range(0, count, 4):  # near copies: one or a few words changed, other case, other white space
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(rng.choice([" ".join(words), texts[i].upper(), texts[i].replace(" ", "  ")]))
    texts += [texts[0], texts[0], None, "", "  \n\t ", "one", "One", "a b c d", "a b c d e", "\n\n\n", "x " * 3000, prose(9000)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[4], None, "s1", None), (5, "another text with a repeated id", "en", "s0", 5)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
