"""Chat formatting with a loss mask, by columnar byte assembly.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a
backslash after the ``<`` of every ``<|`` keeps them apart from these marks: ``<|``
becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on, which can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.llm.textbytes import ragged, text_buffer

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_FORMATTED = "struct<formatted:string,loss_starts:array<int>,loss_ends:array<int>>"
_DIGEST = "struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long>"


def assemble(turns: pa.ListArray, trained_role: str = "assistant") -> pa.StructArray:
    """Format lists of (role, text): the string and the byte ranges under the loss mask.

    Lengths and running offsets of all segments are computed first; then marks, roles
    and texts are each copied into one preallocated buffer.
    """
    rows = turns.flatten()
    role, text = (pc.fill_null(rows.field(k), "") for k in (0, 1))
    trained = pc.equal(role, trained_role).to_numpy(zero_copy_only=False)
    escaped = [pc.replace_substring_regex(x, r"<(\\*)\|", r"<\1\\|") for x in (role, text)]
    contents = [text_buffer(x) for x in escaped]
    marks = [np.frombuffer(m.encode(), np.uint8) for m in MARKS]
    n = len(rows)
    length = np.zeros((n, 5), np.int64)
    length[:, 0::2] = [len(m) for m in marks]
    for k, (_, offsets) in enumerate(contents):
        length[:, 2 * k + 1] = np.diff(offsets)
    place = np.append(0, np.cumsum(length))
    start = place[:-1].reshape(n, 5)
    out = np.empty(place[-1], np.uint8)
    for k, mark in enumerate(marks):
        out[start[:, 2 * k, None] + np.arange(len(mark))] = mark
    for k, (data, _) in enumerate(contents):
        out[ragged(start[:, 2 * k + 1], length[:, 2 * k + 1])] = data
    size = np.array([len(t) if t.is_valid else 0 for t in turns], np.int64)
    bounds = np.append(0, np.cumsum(size))
    formatted = pa.Array.from_buffers(pa.large_string(), len(turns), [
        None, pa.py_buffer(np.append(start[:, 0], place[-1])[bounds].astype(np.int64)), pa.py_buffer(out)])
    row = np.flatnonzero(trained)
    owner = np.searchsorted(bounds, row, "right") - 1
    base = start[bounds[owner], 0] if len(row) else row
    per_text = pa.array(np.searchsorted(owner, np.arange(len(turns) + 1)), pa.int32())
    loss = [pa.ListArray.from_arrays(per_text, pa.array(x - base, pa.int32()))
            for x in (start[row, 3], start[row, 4])]
    return pa.StructArray.from_arrays([formatted.cast(pa.string()), *loss], ["formatted", "loss_starts", "loss_ends"])


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_starts, loss_ends (UTF-8 byte ranges).

    Turns follow in the order of ``turn``; equal numbers are ordered by role and
    text, and repeated rows all stay. A null role or text is empty. A null conv_id is
    a conversation of its own. Other columns are left out.
    """
    @F.arrow_udf(_FORMATTED)
    def build(lists: pa.Array) -> pa.Array:
        return assemble(lists, trained_role)

    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("_turns"))
    pairs = F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return ordered.select("conv_id", build(pairs).alias("_f")).select("conv_id", "_f.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read from formatted rows."""
    @F.arrow_udf(_DIGEST)
    def digest(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for text, first, last in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
            turns = parse(text)
            raw = text.encode()
            loss = "".join(unescape(raw[a:b].decode()) for a, b in zip(first, last))
            whole = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append({
                "n_turns": len(turns), "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                "formatted_chars": len(text),
            })
        return pa.array(rows, pa.struct([(k, pa.string() if "sha" in k else pa.int64()) for k in (
            "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")]))

    return formatted.select("conv_id", digest("formatted", "loss_starts", "loss_ends").alias("_d")).select("conv_id", "_d.*")
