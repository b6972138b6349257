"""Conversations for training, from trees of replies."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.staging import stored
from tablekit.operators.sequences import top_n_per_group, with_index

TURN_END = "</turn>\n"
#: Characters after which a long conversation goes on in a new row, at the next turn.
PART = 1 << 22
FORMATTED = "path long, part int, text string, loss array<struct<start:long,end:long>>"
HEADER = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash in whatever could pass for the template's own marks; ``unescape`` takes it out again."""
    text = text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>")
    return re.sub("#(?=#)", r"#\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def threaded(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """Conversations listed by turn as reply trees of one branch each: ``tree, id, parent, role, text, score``.

    Every row is a message that replies to the one before it. Rows with the same turn are
    ordered by role and text. Null ids are one conversation; a null role or text is empty.
    """
    rows = turns.select(F.col(conv_id).alias("tree"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = stored(with_index(rows, ["tree", "turn", "role", "text"], name="id"), "turns")
    first = rows.groupBy("tree").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first"))
    return rows.join(first, "id", "left").select(
        "tree", "id", F.when(F.col("first").isNull(), F.col("id") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best paths from a root to a leaf of every tree.

    ``messages`` has ``tree, id, parent, score``; ids are unique in the table. A message whose parent is
    null or missing is a root. A path's score is the mean of its messages' (null: 0); equal
    ones go by length, longest first, then by the leaf's id. Messages on a ring of replies
    have no root and are left out.

    Returns ``tree, path`` (the leaf's id), ``distance`` (to the leaf) and ``id``. Each self-join doubles
    the distance that messages look ahead, so the number of joins is the logarithm of the
    longest path.
    """
    node = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = node.select(F.col("id").alias("parent"))
    ahead = stored(node.join(known, "parent", "left_semi").select("id", F.col("parent").alias("up")).union(
        node.join(known, "parent", "left_anti").select("id", F.lit(None).cast("long"))).join(
        node.select("id", "score"), "id").select("id", "up", "score", F.lit(1).cast("long").alias("length")), "replies")
    total, steps = node.count(), [ahead.filter("up is not null").select("id", "up")]
    while not steps[-1].isEmpty() and 1 << (len(steps) - 1) <= total:
        next_up = ahead.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"),
                               F.col("length").alias("further"))
        ahead = stored(ahead.join(next_up, "up", "left").select(
            "id", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("length") + F.coalesce("further", F.lit(0))).alias("length")), "replies")
        steps.append(ahead.filter("up is not null").select("id", "up"))

    leaves = (ahead.filter("up is null").join(node.select(F.col("parent").alias("id")), "id", "left_anti")
              .join(node.select("tree", "id"), "id").withColumn("mean", F.col("score") / F.col("length")))
    chosen = top_n_per_group(leaves, ["tree"], [F.col("mean").desc(), F.col("length").desc(), F.col("id")], branches)
    members = stored(chosen.select("tree", F.col("id").alias("path"), F.lit(0).cast("long").alias("distance"), "id"), "paths")
    for k, step in enumerate(steps[:-1]):
        further = members.join(step, "id").select("tree", "path", (F.col("distance") + (1 << k)).alias("distance"),
                                                  F.col("up").alias("id"))
        members = stored(members.union(further), "paths")
    return members


def _format(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the turns of each path, which come in order, to parts of bounded size."""
    path, part, pieces, loss, size = None, 0, [], [], 0

    def row() -> pd.DataFrame:
        spans = [{"start": a, "end": b} for a, b in loss]
        return pd.DataFrame({"path": [path], "part": [part], "text": ["".join(pieces)], "loss": [spans]})

    for batch in batches:
        done = []
        for at, role, text in zip(batch["path"], batch["role"], batch["text"]):
            if pieces and (at != path or size >= PART):
                done.append(row())
                part, pieces, loss, size = (part + 1 if at == path else 0), [], [], 0
            path = at
            head, body = f"### {escape(role).replace(':', chr(92) + ':')}: ", escape(text)
            if role == "assistant":
                loss.append((size + len(head), size + len(head) + len(body)))
            pieces += [head, body, TURN_END]
            size += len(head) + len(body) + len(TURN_END)
        if done:
            yield pd.concat(done)
    if pieces:
        yield row()


def format_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best paths of every reply tree as conversations for training.

    ``messages`` has ``tree, id, parent, role, text, score``, role and text not null; see ``best_paths``.
    Returns ``path`` (the leaf's id), ``part``, ``text`` and ``loss``, the spans of ``text`` to train on:
    what the assistant says, without marks. A turn reads ``### role: text</turn>``, and marks inside
    texts are escaped. A conversation is one row unless it is very long; then it goes
    on in further parts, so no task holds more than a part.
    """
    turns = best_paths(messages, branches).join(messages.select("id", "role", "text"), "id")
    ordered = turns.select("path", "distance", "role", "text").repartition("path").sortWithinPartitions(
        "path", F.col("distance").desc())
    return ordered.select("path", "role", "text").mapInPandas(_format, FORMATTED)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each path, whose parts come in order, says when it is read back."""
    path, state = None, None

    def row() -> tuple:
        return (path, state["turns"], state["all"].hexdigest(), state["chars"], state["loss"].hexdigest(), state["size"])

    for batch in batches:
        done = []
        for at, text, loss in zip(batch["path"], batch["text"], batch["loss"]):
            if state is None or at != path:
                done += [row()] if state else []
                path = at
                state = {"turns": 0, "all": hashlib.sha256(), "chars": 0, "loss": hashlib.sha256(), "size": 0}
            state["size"] += len(text)
            for turn in text.split(TURN_END)[:-1]:
                head = HEADER.match(turn)
                said = f"{unescape(head[1])}\n{unescape(turn[head.end():])}\n"
                state["turns"] += 1
                state["all"].update(said.encode("utf-8", "surrogatepass"))
            for span in loss:
                said = unescape(text[span["start"]:span["end"]])
                state["chars"] += len(said)
                state["loss"].update(said.encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(done, columns=READ_COLUMNS)
    if state:
        yield pd.DataFrame([row()], columns=READ_COLUMNS)


READ = "path long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
READ_COLUMNS = [c.split()[0] for c in READ.split(", ")]


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and report what they hold, one row per path.

    ``turns_sha256`` is the digest of every turn's role and text, a line break after each; ``loss_sha256``
    and ``loss_chars`` are those of the text under the loss spans, unescaped.
    """
    return formatted.repartition("path").sortWithinPartitions("path", "part").mapInPandas(_read, READ)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations listed by turn and read them back: ``conv_id`` and the columns of ``read_back``."""
    messages = stored(threaded(turns), "messages")
    read = read_back(format_paths(messages))
    return read.join(messages.select(F.col("id").alias("path"), F.col("tree").alias("conv_id")), "path").select(
        "conv_id", *READ_COLUMNS[1:])
