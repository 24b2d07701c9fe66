import hashlib
import random

from vidpulse.llm.chat_format import CONTROL_STRINGS, format_conversations, formatted_digests, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def conversations():
    """Made-up turns, many of them with control strings or escapes inside."""
    rng = random.Random(1)
    parts = [*CONTROL_STRINGS, "<\\s>", "<\\\\/s>", "\\", "<", "[", "é", "\U0001f600", "\n", " ok ", "s>", "INST]"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "a\nb\\n", "</s>"]), "".join(rng.choices(parts, k=rng.randint(0, 12))))
            for c in range(200) for t in range(rng.randint(1, 9))]
    rows += [(None, 1, "user", "x"), (None, 0, "assistant", None), (300, 0, "assistant", "long " * 100_000), (301, None, "user", "")]
    rng.shuffle(rows)
    return rows


def test_turns_and_loss_text_read_back(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = conversations()
        turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 formatted", "2 loss_spans")
        found = sorted([tuple(r)[:5] for r in formatted_digests(turns).collect()], key=str)
        texts = {r.conv_id: r.formatted for r in format_conversations(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = []
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])]
        loss = "".join(text for role, text in own if role == "assistant")
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        expected.append((conv, len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)), len(loss), sha(loss)))
        assert read_turns(texts[conv]) == own
        assert texts[conv].count("<|im_start|>") == texts[conv].count("<|im_end|>") == len(own)
    assert found == sorted(expected, key=str)


def test_no_turns(spark):
    assert formatted_digests(spark.createDataFrame([], SCHEMA)).count() == 0
