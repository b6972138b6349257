"""Repair of damaged conversations: the cheapest edits after which roles alternate and no turn is empty, repeated or cut off."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.staging import stored

SPACE = " \t\n\v\f\r"
#: What an edit costs. A turn that is cut off costs CUT_OFF more if it stays.
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
#: Which role may follow which, by first letters: nothing, or a system turn or none and then user and assistant in turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


class Edits:
    """A run of edits in the tree of all edit sequences that may still turn out best."""

    __slots__ = ("before", "letters", "used")

    def __init__(self, before: Edits | None, letters: bytes):
        self.before, self.letters, self.used = before, bytearray(letters), 0

    def drop(self) -> None:
        """Forget one use, and the run itself with the last one."""
        self.used -= 1
        if not self.used and self.before:
            self.before.drop()

    def line(self) -> list[Edits]:
        """The runs from the first one to this."""
        runs = [self]
        while runs[-1].before:
            runs.append(runs[-1].before)
        return runs[::-1]


class Repair:
    """Finds the cheapest edits of one conversation while its turns come in, first in ASCII order among equals.

    For each role that the repaired conversation may end with so far (none, system, user, assistant), the best edits
    that lead there survive. They share their beginnings in a tree that counts its uses. What all survivors
    have in common is certain and is handed out at once, so only undecided edits are held, at a byte each. Equally
    cheap ones are compared over all that is undecided.

    Edits are letters: D(elete), I(nsert), K(eep), R(erole), and J for keeping a system turn.
    """

    def __init__(self) -> None:
        start = Edits(None, b"")
        start.used = 1
        self.best = {"": (0, start)}

    def add(self, initial: str, must_go: bool, cut_off: bool) -> bytes:
        """Take in a turn, given the first letter of its role, and return the edits that have become certain."""
        self._insert()
        offers: dict[str, tuple] = {}
        for last, (cost, edits) in self.best.items():
            self._offer(offers, last, cost + DELETE, edits, b"D")
            if not must_go:
                cost += CUT_OFF * cut_off
                if initial and initial in FOLLOWS[last]:
                    self._offer(offers, initial, cost, edits, b"J" if initial == "s" else b"K")
                role = FOLLOWS[last][-1]
                self._offer(offers, role, cost + REROLE, edits, b"R")
        # From an assistant's turn all goes on as from the beginning, but that a system turn would have to go.
        if "a" in offers:
            for last, more in (("", DELETE), ("s", 0)):
                if last in offers and offers[last][0] > offers["a"][0] + more:
                    del offers[last]
        self._take(offers)
        return self._certain()

    def finish(self) -> bytes:
        """The edits that were still undecided."""
        self._insert()
        offers: dict[str, tuple] = {}
        for last in ("", "a"):
            if last in self.best:
                self._offer(offers, "", *self.best[last], b"")
        self._take(offers)
        return self._certain()

    def _insert(self) -> None:
        """Let an inserted turn follow where that is cheaper. Two in a row never are."""
        offers = {last: (cost, edits, b"") for last, (cost, edits) in self.best.items()}
        for last, (cost, edits) in self.best.items():
            self._offer(offers, FOLLOWS[last][-1], cost + INSERT, edits, b"I")
        if any(offer[2] for offer in offers.values()):
            self._take(offers)

    def _offer(self, offers: dict[str, tuple], role: str, cost: int, edits: Edits, letter: bytes) -> None:
        other = offers.get(role)
        if other is None or cost < other[0] or cost == other[0] and self._comes_first(edits, letter, *other[1:]):
            offers[role] = cost, edits, letter

    @staticmethod
    def _comes_first(a: Edits, letter_a: bytes, b: Edits, letter_b: bytes) -> bool:
        """Compare two edit sequences: runs that part always do so with different letters."""
        runs_a, runs_b = a.line(), b.line()
        same = 0
        while same < min(len(runs_a), len(runs_b)) and runs_a[same] is runs_b[same]:
            same += 1
        next_a = runs_a[same].letters if same < len(runs_a) else letter_a
        next_b = runs_b[same].letters if same < len(runs_b) else letter_b
        return next_a[:1] < next_b[:1]

    def _take(self, offers: dict[str, tuple]) -> None:
        """Put the offers in the place of the survivors."""
        old = [edits for _, edits in self.best.values()]
        wanted = [edits for _, edits, _ in offers.values()]
        self.best = {}
        for role, (cost, edits, letter) in offers.items():
            if letter and (edits.used > 1 or wanted.count(edits) > 1):
                edits.used += 1
                edits = Edits(edits, letter)
            else:
                edits.letters += letter
            edits.used += 1
            self.best[role] = cost, edits
        for edits in old:
            edits.drop()

    def _certain(self) -> bytes:
        for _, edits in self.best.values():
            for run in edits.line():
                while run.before and run.before.used == 1:  # nobody else needs what is before: join the two
                    before = run.before
                    before.letters += run.letters
                    run.letters, run.before = before.letters, before.before
        first = next(iter(self.best.values()))[1].line()[0]
        certain = bytes(first.letters)
        first.letters.clear()
        return certain


EDITS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                   ("new_role", pa.string())])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation, whose turns come in order."""
    conv, repair, step, position, last, out = None, None, 0, 0, "", []

    def put(letters: bytes) -> None:
        nonlocal step, position, last
        for letter in letters.decode():
            role = None
            if letter in "IR":
                role = ROLES[FOLLOWS[last][-1]]
            if letter != "D":
                last = "s" if letter == "J" else FOLLOWS[last][-1]
            out.append((conv, step, None if letter == "I" else position, "K" if letter == "J" else letter, role))
            step, position = step + 1, position + (letter != "I")

    def batch_of() -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * len(EDITS)
        found = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, EDITS)], schema=EDITS)
        out.clear()
        return found

    for batch in batches:
        for at, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or at != conv:
                if repair:
                    put(repair.finish())
                conv, repair, step, position, last = at, Repair(), 0, 0, ""
            put(repair.add(initial, fault in ("blank", "duplicate"), fault == "truncated"))
        yield batch_of()
    if repair:
        put(repair.finish())
        yield batch_of()


def checked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each turn's ``position`` in its conversation, from 0, and its first ``fault``.

    A turn is ``blank`` if its text holds white space only, a ``duplicate`` if the same role said the same before, and
    ``truncated`` if its text does not end with a full stop, exclamation or question mark. Turns are
    ordered by number, unnumbered ones first, then by role and text. Null conv_ids are one conversation; a null role or
    text is a space. ``illegal`` marks turns whose role may not follow the one before.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    told = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    initial, before = F.substring("role", 1, 1), F.lag(F.substring("role", 1, 1)).over(order)
    rows = stored(told.select(
        "*", (F.row_number().over(order) - 1).cast("long").alias("position"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1).alias("end"), F.sha2("text", 256).alias("said")), "turns")
    first = rows.groupBy("conv_id", "role", "said").agg(F.min("position").alias("position")).select(
        "conv_id", "position", F.lit(True).alias("first"))
    fault = (F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    return stored(with_turns(rows, first).select("conv_id", "turn", "role", "text", "position", fault.alias("fault"), "illegal"), "checked")


def with_turns(rows: DataFrame, more: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``more`` has for the same conversation and position, null where it has none."""
    more = more.withColumnsRenamed({"conv_id": "_conv_id", "position": "_position"})
    same = rows["conv_id"].eqNullSafe(more["_conv_id"]) & (rows["position"] == more["_position"])
    return rows.join(more, same, "left").drop("_conv_id", "_position")


def repaired_turns(checked: DataFrame) -> DataFrame:
    """Every edit of every conversation: ``conv_id, step, edit, cost, role, text``, ``step`` being its place in order.

    ``checked`` comes from ``checked_turns``. ``edit`` is K(eep), R(erole), D(elete) or I(nsert); role
    and text are those after it, null for deleted turns. Blank and repeated turns are always deleted. The turns left
    are at most one system turn at the start and then user and assistant in turn, up to an assistant's.
    One task reads all of a conversation, as each edit may depend on any before, but holds only what is undecided.
    """
    fault = F.coalesce("fault", F.lit(""))
    ordered = checked.select("conv_id", "position", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")).repartition(
        "conv_id").sortWithinPartitions("conv_id", "position").drop("position")
    edits = stored(ordered.mapInArrow(_edits, "conv_id long, step long, position long, edit string, new_role string"), "edits")
    told = with_turns(edits, checked.select("conv_id", "position", "role", "text", fault.alias("fault")))
    stays = F.col("edit").isin("K", "R")
    price = F.create_map(*[F.lit(x) for x in ("K", 0, "R", REROLE, "D", DELETE, "I", INSERT)])
    return told.select(
        "conv_id", "step", "edit",
        (price[F.col("edit")] + F.when(stays & (F.col("fault") == "truncated"), CUT_OFF).otherwise(0)).cast("long").alias("cost"),
        F.when(F.col("edit") != "D", F.coalesce("new_role", "role")).alias("role"),
        F.when(F.col("edit") == "I", "").when(stays, F.col("text")).alias("text"))


def _told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each conversation, whose edits come in order, says in the end."""
    conv, now, out = None, None, []

    def close() -> None:
        if now:
            out.append((conv, now["cost"], "".join(now["audit"]), now["text"].hexdigest()))

    for batch in batches:
        for at, edit, cost, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or at != conv:
                close()
                conv, now = at, {"cost": 0, "audit": [], "text": hashlib.sha256(), "line": ""}
            now["cost"] += cost
            now["audit"].append(edit)
            if role is not None:
                now["text"].update(f"{now['line']}{role}:{text}".encode())
                now["line"] = "\n"
        yield pa.RecordBatch.from_pylist([dict(zip(TOLD.names, row)) for row in out], TOLD)
        out.clear()
    close()
    yield pa.RecordBatch.from_pylist([dict(zip(TOLD.names, row)) for row in out], TOLD)


TOLD = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of the repair, its edits and a digest of what it says afterwards.

    ``gaps`` is how many turn numbers are missing between the first and the last; ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` count turns (see ``checked_turns``). ``audit`` has a letter for each edit (see ``repaired_turns``), and the
    digest is that of all ``role:text``, a line break between them.
    """
    checked = checked_turns(turns)
    faults = checked.groupBy(F.col("conv_id").alias("conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    ordered = repaired_turns(checked).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    told = ordered.select("conv_id", "edit", "cost", "role", "text").mapInArrow(
        _told, "conv_id long, cost long, audit string, repaired_sha256 string")
    return told.join(faults, told["conv_id"].eqNullSafe(faults["conv"])).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
