"""Formatting conversations as training text, with the spans that count for the loss.

Every turn becomes `<|im_start|>role`, a line feed, its text, `<|im_end|>` and a line feed. Control strings
inside texts get a backslash after their first character, so no text can open or close a turn, and
reading the turns back gives the exact texts.

The bytes are assembled by column: segment lengths and their running sums give the place of each
header, text and footer, and numpy copies them into one preallocated buffer, which becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.blocks import batch_of, complete_groups
from vidpulse.llm.hashing import text_bytes

#: Strings with which common chat templates mark turns.
CONTROL_STRINGS = ("<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
                   "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<|eot_id|>", "<|begin_of_text|>")
START, END = "<|im_start|>", "<|im_end|>"
LOSS_ROLE = "assistant"

_TAILS = "|".join(re.escape(s[1:]) for s in sorted(CONTROL_STRINGS, key=len, reverse=True))
_PLAIN = rf"([<\[])(\\*)({_TAILS})"
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_TAILS})")
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)
_FORMATTED = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(pa.list_(pa.int64())))])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _PLAIN, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def assemble(segments: list[pa.Array]) -> pa.Array:
    """Joins the strings of several columns row by row in one buffer."""
    parts = [text_bytes(s) for s in segments]
    lengths = np.stack([np.diff(starts) for _, starts in parts], axis=1)
    ends = np.cumsum(lengths.reshape(-1)).reshape(lengths.shape)
    out = np.empty(int(ends[-1, -1]) if len(ends) else 0, np.uint8)
    for (data, starts), length, end in zip(parts, lengths.T, ends.T):
        out[np.arange(len(data)) + np.repeat(end - length - starts[:-1], length)] = data
    offsets = np.concatenate([[0], ends[:, -1]]) if len(ends) else np.zeros(1, np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, cuts in complete_groups(batches, "conv_id"):
        role = table["role"].combine_chunks().fill_null("")
        text = escape(table["text"].combine_chunks().fill_null(""))
        name = pc.replace_substring(pc.replace_substring(role, "\\", "\\\\"), "\n", "\\n")
        header = pc.binary_join_element_wise(START, escape(name), "\n", "")
        footer = pa.array([END + "\n"]).take(pa.array(np.zeros(len(text), np.int64)))
        rows = assemble([header, text, footer])
        chars = pc.utf8_length(rows).to_numpy()
        before = np.cumsum(chars) - chars
        first = before + pc.utf8_length(header).to_numpy()
        spans = np.stack([first, first + pc.utf8_length(text).to_numpy()], axis=1)
        loss = pc.equal(role, LOSS_ROLE).to_numpy(zero_copy_only=False)
        data, starts = text_bytes(rows)
        offsets = starts[cuts]
        whole = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])
        masks = [(spans[a:b][loss[a:b]] - before[a]).tolist() for a, b in zip(cuts, cuts[1:])]
        yield pa.record_batch([table["conv_id"].combine_chunks().take(pa.array(cuts[:-1])), whole.cast(pa.string()),
                               pa.array(masks, _FORMATTED.field("loss_spans").type)], schema=_FORMATTED)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (code point ranges of the assistant's texts).

    Turns need conv_id, turn, role and text and are taken in order of turn (null first), equal ones by role and
    text. A null text or role is empty. Turns without a conv_id are one conversation.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(_format, "conv_id long, formatted string, loss_spans array<array<long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    name = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(name(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    for batch in batches:
        rows = []
        for conv_id, formatted, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
            turns, loss = read_turns(formatted), [unescape(formatted[a:b]) for a, b in spans]
            rows.append((conv_id, len(turns), sha(f"{role}\n{text}\n" for role, text in turns), sum(map(len, loss)), sha(loss), len(formatted)))
        yield batch_of(_DIGESTS, rows)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: per conversation counts and digests of its turns and loss text."""
    return format_conversations(turns).mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
