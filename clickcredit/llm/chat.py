"""Conversations as training streams in which shared beginnings stand only once.

Conversations are sorted by their turns, so that those with equal first turns are
neighbours, and dealt out as shards.  Within a shard they form a prefix tree: each turn
that differs from the conversation before is written once, depth first, with its position
in its conversation and the intervals of the stream, its ancestors, that it attends to.
Positions and intervals count tokens, or characters of the formatted text where no
tokenizer is given.

A formatted turn is ``### role: text </turn>`` and a line feed.  In roles and texts the
characters ``\\ # < :`` follow a backslash, so no text can look like a control string.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.common import stored

LEARNED_ROLE = "assistant"
_END = " </turn>\n"
_PACKED = (
    "shard int, conv_id {}, path array<long>, start long, stop long, position long, "
    "attends array<struct<start:long,stop:long>>, text string, loss_start int, loss_stop int, "
    "tokens array<int>, loss_token_start int, loss_token_stop int"
)


def _escape(text: str) -> str:
    return re.sub(r"([\\#<:])", r"\\\1", text)


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _grow_tree(batches: Iterator[pd.DataFrame], encode: Callable[[str], list[int]] | None) -> Iterator[pd.DataFrame]:
    """Rows for new turns and for conversations; the path to the last conversation is all that is kept."""
    shard, end = TaskContext.get().partitionId(), 0
    path: list[tuple[tuple[str, str], int, int]] = []
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
            turns = [(turn["role"] or "", turn["text"] or "") for turn in turns]
            shared = 0
            while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                shared += 1
            del path[shared:]
            attends: list[tuple[int, int]] = []
            for _, start, stop in path:
                attends[-1:] = [(attends[-1][0], stop)] if attends and attends[-1][1] == start else [*attends[-1:], (start, stop)]
            position = sum(stop - start for _, start, stop in path)
            for role, text in turns[shared:]:
                head, body = f"### {_escape(role)}: ", _escape(text)
                parts = [list(encode(part)) for part in (head, body, _END)] if encode else [head, body, _END]
                start, end = end, end + sum(map(len, parts))
                loss = (len(head), len(head) + len(body)) if role == LEARNED_ROLE else (0, 0)
                tokens: tuple = (None, None, None)
                if encode:
                    first = len(parts[0])
                    tokens = (sum(parts, []), *((first, first + len(parts[1])) if role == LEARNED_ROLE else (0, 0)))
                rows.append((shard, None, None, start, end, position, [{"start": a, "stop": b} for a, b in attends], head + body + _END, *loss, *tokens))
                path.append(((role, text), start, end))
                position += end - start
                attends[-1:] = [(attends[-1][0], end)] if attends and attends[-1][1] == start else [*attends[-1:], (start, end)]
            rows.append((shard, conv_id, [start for _, start, _ in path], *[None] * 10))
        names = [field.split()[0] for field in _PACKED.split(", ")]
        yield pd.DataFrame(rows, columns=names).astype({n: "Int64" for n in ("start", "stop", "position", "loss_start", "loss_stop", "loss_token_start", "loss_token_stop")} | {"conv_id": object})


def pack_conversations(conversations: DataFrame, encode: Callable[[str], list[int]] | None = None) -> DataFrame:
    """Write the prefix trees of ``conversations`` (conv_id, turn, role, text).

    Rows with ``text`` are turns: their place in the shard's stream (``start``, ``stop``), their
    ``position``, the intervals they attend to besides themselves, and the part of the text to
    learn from.  Rows with ``path`` are conversations: the starts of their turns.  Turns with
    equal numbers are ordered by role, then text; NULL roles and texts count as empty; rows
    without a conv_id are one conversation.

    ``encode`` turns text into token ids.  With it, turns also carry their ``tokens`` and which of
    them to learn from, and ``start``, ``stop``, ``position`` and the intervals count tokens; the
    token at place i of a turn has position ``position`` + i.  Header, text and end of a turn are
    encoded apart, so that no token crosses the edge of the loss mask.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ordered = (
        whole.withColumn("key", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
        .repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    )
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return stored(ordered.select("conv_id", "turns").mapInPandas(lambda batches: _grow_tree(batches, encode), _PACKED.format(kind)))


def read_conversations(packed: DataFrame) -> DataFrame:
    """Conversations read back from their trees: (conv_id, turns, learned, formatted_chars).

    ``turns`` is an array of (role, text), ``learned`` the texts under the loss mask.
    """
    turns = packed.where("text is not null").select("shard", "start", "text", "loss_start", "loss_stop")
    paths = packed.where("path is not null").select("conv_id", "shard", F.posexplode("path").alias("at", "start"))
    node = F.struct("at", "text", "loss_start", "loss_stop")
    whole = paths.join(turns, ["shard", "start"]).groupBy("conv_id").agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    header = r"(?s)^### ((?:[^\\:]|\\.)*+): "

    def turn(node: Column) -> Column:
        role = F.regexp_extract(node["text"], header, 1)
        body = F.substring(node["text"], F.length(role) + 7, F.length(node["text"]) - F.length(role) - 6 - len(_END))
        return F.struct(_unescaped(role).alias("role"), _unescaped(body).alias("text"))

    masked = F.filter("nodes", lambda n: n["loss_stop"] > 0)
    learned = F.transform(masked, lambda n: _unescaped(F.substring(n["text"], n["loss_start"] + 1, n["loss_stop"] - n["loss_start"])))
    return whole.select(
        "conv_id", F.transform("nodes", turn).alias("turns"), learned.alias("learned"),
        F.aggregate("nodes", F.lit(0).cast("long"), lambda total, n: total + F.length(n["text"])).alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Number, digest and learned text of every conversation's turns, read back from the packed trees."""
    found = read_conversations(pack_conversations(conversations))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
