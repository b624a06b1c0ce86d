"""Formatting conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens choose the spans: a window takes whole turns
until the next one would exceed the budget.  Each later window begins with the
system turn and as much of the latest history as ``history_tokens`` allows.
The loss mask covers assistant texts, each in the first window that holds it;
repeated ones give context only.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  Where a text has ``<|`` itself, a backslash
is put between the two characters (and one more where there are some), so no
text can open or close a turn and every text can be read back as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from turbofleet.llm.word_pieces import read_definition, text_ids, word_ids

START, END = "<|im_start|>", "<|im_end|>"
#: Tokens that the marks of a turn count for.
MARK_TOKENS = 4


class Turn(NamedTuple):
    """A formatted turn, its tokens, and where the text lies in it."""

    role: str
    formatted: str
    tokens: int
    text_at: int
    text_end: int


class Window(NamedTuple):
    """A formatted window; ``new_from`` is where turns begin that no earlier window has."""

    text: str
    n_tokens: int
    new_from: int
    loss: list[tuple[int, int]]


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, body: str, tokens: int) -> Turn:
    """The turn of an escaped text.  Line feeds in a role, which ends at the first, are written as %0A, and % as %25."""
    head = f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n"
    return Turn(role, f"{head}{body}{END}\n", tokens + MARK_TOKENS, len(head), len(head) + len(body))


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in a formatted text."""
    at = 0
    while at < len(formatted):
        line, close = formatted.index("\n", at), formatted.index(END, at)
        role = unescape(formatted[at + len(START) : line]).replace("%0A", "\n").replace("%25", "%")
        yield role, unescape(formatted[line + 1 : close])
        at = close + len(END) + 1


def _window(repeated: list[Turn], new: list[Turn]) -> Window:
    at = new_from = sum(len(t.formatted) for t in repeated)
    loss = []
    for turn in new:
        if turn.role == "assistant":
            loss.append((at + turn.text_at, at + turn.text_end))
        at += len(turn.formatted)
    turns = repeated + new
    return Window("".join(t.formatted for t in turns), sum(t.tokens for t in turns), new_from, loss)


def windows_of(turns: Iterator[Turn], budget: int, history_tokens: int) -> Iterator[Window]:
    """The windows of one conversation, holding no more than a window of it at a time."""
    system: list[Turn] = []
    repeated: list[Turn] = []
    span: list[Turn] = []
    span_from = total = 0  # prefix sums: tokens before the span, and before the turn at hand
    for turn in turns:
        if span and sum(t.tokens for t in repeated) + total + turn.tokens - span_from > budget:
            yield _window(repeated, span)
            allowed = min(history_tokens, budget - turn.tokens - sum(t.tokens for t in system))
            history: list[Turn] = []
            for past in reversed((repeated + span)[len(system) :]):
                allowed -= past.tokens
                if allowed < 0:
                    break
                history.append(past)
            repeated, span, span_from = system + history[::-1], [], total
        if total == 0 and turn.role == "system":
            system = [turn]
        span.append(turn)
        total += turn.tokens
    if span:
        yield _window(repeated, span)


def format_chats(turns: DataFrame, tokenizer_path: str, budget: int = 2048, history_tokens: int = 512) -> DataFrame:
    """The windows of all conversations in ``turns`` (conv_id, turn, role, text).

    Returns (conv_id, window from 0, text, n_tokens, new_from, loss): ``loss``
    holds the (start, stop) characters under the loss mask.  The first turn is
    the system turn if its role is ``system``.  A turn that is longer than the
    budget is not cut; its window exceeds the budget.  Null texts and roles
    are empty.  Turns that share a number follow by role and text, repeated
    rows are turns of their own, and other columns are ignored.  The windows
    of a conversation lie together and in order in one partition.

    Texts are tokenized and escaped where they are read, so a conversation that
    holds much of the table leaves only the cutting of its windows to one task.
    """
    definition = read_definition(tokenizer_path)
    kind = turns.schema["conv_id"].dataType.simpleString()

    @F.arrow_udf("struct<tokens: long, escaped: string>")
    def prepare(texts: pa.Array) -> pa.Array:
        """Each text's tokens, and the escaped text where it differs."""
        words = word_ids(definition)
        tokens, escaped = [], []
        for text in texts.to_pylist():
            tokens.append(len(text_ids(text.encode(), words)) // 4)
            body = escape(text)
            escaped.append(None if body == text else body)
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(escaped, pa.string())], ["tokens", "escaped"])

    def run(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        row = next(rows, None)
        while row is not None:
            conv = row[0]

            def own() -> Iterator[Turn]:
                nonlocal row
                while row is not None and row[0] == conv:
                    yield format_turn(*row[1:])
                    row = next(rows, None)

            for number, w in enumerate(windows_of(own(), budget, history_tokens)):
                spans = [{"start": a, "stop": b} for a, b in w.loss]
                yield pa.RecordBatch.from_pylist([{"conv_id": conv, "window": number, "text": w.text, "n_tokens": w.n_tokens, "new_from": w.new_from, "loss": spans}], schema)

    schema = pa.schema(
        [
            ("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)),
            ("window", pa.int32()),
            ("text", pa.string()),
            ("n_tokens", pa.int64()),
            ("new_from", pa.int64()),
            ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ]
    )
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    prepared = turns.select("conv_id", "turn", role, text).withColumn("made", prepare("text")).select("conv_id", "turn", "role", "text", "made.*")
    ordered = prepared.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    out = f"conv_id {kind}, window int, text string, n_tokens long, new_from long, loss array<struct<start: long, stop: long>>"
    return ordered.select("conv_id", "role", F.coalesce("escaped", "text"), "tokens").mapInArrow(run, out)
