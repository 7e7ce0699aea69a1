"""Rebuilding chat conversations from an event log, and formatting them for training."""

from __future__ import annotations

import re
from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

OPEN, CLOSE = "<|turn|>", "<|end|>\n"
# What common chat templates use as markers; none may stand in a text as written.
CONTROL = re.compile(r"<\||</?s>|\[/?INST\]|<</?SYS>>")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<\|turn\|>((?:\\.|[^\\\n])*)\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Double every backslash and put one inside every control string."""
    return CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[int], list[int]]:
    """Format (role, text) turns; also where, in code points, the texts of the ``learned`` role start and end."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head = f"{OPEN}{escape(role).replace(chr(10), chr(92) + chr(10))}\n"
        body = escape(text)
        if role == learned:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), starts, ends


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


class _Conversation:
    """The messages of one conversation as they stand after the events so far."""

    def __init__(self) -> None:
        self.messages: dict[int, tuple[str, list[str]]] = {}
        self.order: list[int] = []

    def apply(self, kind: str, message: int, role: str, text: str) -> None:
        if kind == "message":
            if message not in self.messages:
                insort(self.order, message)
            self.messages[message] = (role, [text])
        elif message not in self.messages:
            return
        elif kind == "delta":
            self.messages[message][1].append(text)
        elif kind == "edit":
            self.messages[message] = (self.messages[message][0], [text])
        elif kind == "regenerate":
            self.messages[message] = (self.messages[message][0], [])
            while self.order[-1] > message:
                del self.messages[self.order.pop()]

    def turns(self) -> list[tuple[str, str]]:
        return [(role, "".join(parts)) for role, parts in map(self.messages.__getitem__, self.order)]


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log into one formatted conversation per conv_id.

    Events (conv_id long, seq long, kind, message long, role, text) are
    spread by conversation, sorted by seq and applied one after another:

    - ``message`` opens message number ``message`` with a role and a first text;
    - ``delta`` adds streamed text to it;
    - ``edit`` replaces its text;
    - ``regenerate`` empties it for a new answer and drops the later messages.

    Events for a message that isn't open are skipped, as are other kinds.  A
    null text or role is empty; null message numbers count as 0; a null
    conv_id is a conversation of its own; events with the same seq apply in
    order of message, kind and text.

    Returns conv_id, formatted, and loss_start and loss_end, the code points
    between which the assistant's texts lie: what a model should learn to
    write.  A task holds one conversation at a time.  An empty log gives an
    empty result.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: list[tuple] = []
        current, key = None, None
        for batch in batches:
            for conv_id, kind, message, role, text in batch.itertuples(index=False, name=None):
                if current is None or conv_id != key:
                    if current is not None:
                        done.append((key, *render(current.turns())))
                    current, key = _Conversation(), conv_id
                current.apply(kind or "", int(message), role or "", text or "")
            if done:
                yield table(done)
                done = []
        if current is not None:
            yield table([(key, *render(current.turns()))])

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame([(None if key == "" else int(key), *rest) for key, *rest in rows],
                            columns=["conv_id", "formatted", "loss_start", "loss_end"]).astype({"conv_id": "Int64"})

    ordered = (events.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message", "kind", "text")
               .selectExpr("coalesce(string(conv_id), '') AS conv_id", "kind", "coalesce(message, 0L) AS message", "role", "text"))
    return ordered.mapInPandas(fold, "conv_id long, formatted string, loss_start array<long>, loss_end array<long>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Recover from formatted conversations their turns and, unescaped, the texts under the loss mask.

    Adds turns (array of role and text) and learned (array of texts).
    """
    @pandas_udf("struct<turns: array<struct<role: string, text: string>>, learned: array<string>>")
    def recover(conversations: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": role, "text": text} for role, text in parse(f)] for f in conversations["formatted"]],
            "learned": [[unescape(f[int(a):int(b)]) for a, b in zip(starts, ends, strict=True)] for f, starts, ends in
                        conversations[["formatted", "loss_start", "loss_end"]].itertuples(index=False, name=None)]})

    return formatted.withColumn("_back", recover(F.struct("formatted", "loss_start", "loss_end"))).select(
        *formatted.columns, "_back.*")
