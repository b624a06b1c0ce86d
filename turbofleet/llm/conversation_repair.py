"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then user and assistant in
turn, ending with the assistant; or nothing.  The cheapest edits that get there
are found by Viterbi search over the role of the last turn kept: turns are kept,
deleted or given another role, and empty turns inserted.

The paths that may still win form a tree.  A node that no path needs any more is
dropped, and once all paths run through the same node the edits up to it are
certain and leave the tree.  So memory follows the undecided stretch and not the
conversation, while paths of equal cost are still compared by all their
undecided edits.  A path that costs more than ``SPREAD`` above the cheapest can't
win any more: the cheapest could take over all its later edits for less.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: The initials that may follow each initial; the empty one stands for the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: What it costs at most to go on from one state like from another: insert an assistant turn, delete a system turn.
SPREAD = INSERT_COST + DELETE_COST
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Characters of text and number of edits that a task hands on at a time.
BATCH_CHARS, BATCH_EDITS = 1 << 22, 4096


@dataclass(eq=False, slots=True)
class Edit:
    """A node of the tree: an edit after ``before``; it is in use while edits follow it or a path ends here."""

    name: str = ""
    role: str | None = None
    text: str | None = None
    cost: int = 0
    before: Edit | None = None
    after: list[Edit] = field(default_factory=list)
    ends: int = 0


@dataclass(slots=True)
class Path:
    """A way to reach a state: the tree's node up to which it is stored, and its newest edits.

    ``order`` is the place of the stored edits among those of all paths in ASCII
    order.  All of them cover the same turns, so none is the beginning of
    another and the order stays, whatever follows.
    """

    cost: int
    order: int
    node: Edit
    new: tuple[tuple[str, str | None, str | None, int], ...] = ()

    def initials(self) -> tuple[int, str]:
        return self.order, "".join(edit[0] for edit in self.new)

    def beats(self, other: Path | None) -> bool:
        if other is None or self.cost != other.cost:
            return other is None or self.cost < other.cost
        return self.initials() < other.initials()


class Search:
    """The search through one conversation; ``add`` and ``finish`` return the edits that have become certain."""

    def __init__(self) -> None:
        self.root = Edit(ends=1)
        self.paths = {"": Path(0, 0, self.root)}

    def add(self, role: str, text: str, fault: str | None) -> list[Edit]:
        found: dict[str, Path] = {}
        late = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, path in self._with_inserts().items():
            self._offer(found, state, path, "D", None, None, DELETE_COST)
            if fault in (BLANK, DUPLICATE):
                continue
            for initial in FOLLOWS[state]:
                if role[:1] == initial:
                    self._offer(found, initial, path, "K", role, text, late)
                elif initial in ROLES:
                    self._offer(found, initial, path, "R", ROLES[initial], text, late + REROLE_COST)
        limit = min(path.cost for path in found.values()) + SPREAD
        return self._move_to({state: path for state, path in found.items() if path.cost <= limit})

    def finish(self) -> list[Edit]:
        best = None
        for state, path in self._with_inserts().items():
            if state in ("", "a") and path.beats(best):
                best = path
        return self._move_to({"": best})

    def _with_inserts(self) -> dict[str, Path]:
        paths = dict(self.paths)
        for _ in range(2):
            for state, path in list(paths.items()):
                initial = FOLLOWS[state][-1]
                self._offer(paths, initial, path, "I", ROLES[initial], "", INSERT_COST)
        return paths

    @staticmethod
    def _offer(paths: dict[str, Path], state: str, path: Path, name: str, role: str | None, text: str | None, cost: int) -> None:
        longer = Path(path.cost + cost, path.order, path.node, (*path.new, (name, role, text, cost)))
        if longer.beats(paths.get(state)):
            paths[state] = longer

    def _move_to(self, paths: dict[str, Path]) -> list[Edit]:
        """Grow the tree by the new edits, drop what no path needs, and take out what all share."""
        old = [path.node for path in self.paths.values()]
        self.paths = {}
        for order, (state, path) in enumerate(sorted(paths.items(), key=lambda item: item[1].initials())):
            node = path.node
            for edit in path.new:
                node.after.append(Edit(*edit, node))
                node = node.after[-1]
            node.ends += 1
            self.paths[state] = Path(path.cost, order, node)
        for node in old:
            node.ends -= 1
            while node.before is not None and not node.after and not node.ends:
                node.before.after.remove(node)
                node = node.before
        certain = []
        while len(self.root.after) == 1 and not self.root.ends:
            self.root = self.root.after[0]
            self.root.before = None
            certain.append(self.root)
        return certain


def mark_faults(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """The turns (conv_id, turn, role, text) with what is wrong, each conversation in one partition.

    ``fault`` is the first that holds: blank (only white space), duplicate (role
    and text seen earlier), truncated (the last character is no end of a
    sentence).  ``illegal`` tells that the role can't follow the one before.
    Turns are ordered by ``order_col``, null first, then by role and text.  Null
    roles and texts are empty; turns without a conversation are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv_id"), F.col(order_col).alias("turn"), role.alias("role"), text.alias("text"))
    # Both windows keep to the partitioning by conversation, so rows move once.
    rows = rows.repartition("conv_id").withColumns({"_a": F.xxhash64(F.lit(1), "role", "text"), "_b": F.xxhash64(F.lit(2), "role", "text")})
    same = Window.partitionBy("conv_id", "_a", "_b").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    shown = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(shown == "", BLANK)
        .when(F.col("_nth") > 1, DUPLICATE)
        .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), TRUNCATED)
    )
    pair = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    marked = rows.withColumn("_nth", F.row_number().over(same)).withColumns({"fault": fault, "_pair": pair})
    illegal = F.col("_pair").isNotNull() & ~F.col("_pair").isin("su", "ua", "au")
    return marked.select("conv_id", "turn", "role", "text", "fault", illegal.alias("illegal"))


def repair(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """The cheapest edits that make each conversation sound.

    One row per edit, each conversation's in order in one partition: conv_id,
    step (from 0), edit (K keep, R another role, D delete, I insert), role and
    text (of the repaired turn; null where it is deleted), cost.  Keeping is free,
    an insertion or another role costs 2, a deletion 3, and a truncated turn that
    stays 1 more.  Blank and repeated turns must go.  Of equally cheap repairs the
    one whose initials come first in ASCII order is taken.  Turns are read as by
    ``mark_faults``; a conversation without turns has no rows.
    """
    marked = mark_faults(turns, id_col, order_col)
    kind = marked.schema["conv_id"].dataType.simpleString()
    types = [to_arrow_type(marked.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    names = ["conv_id", "step", "edit", "role", "text", "cost"]

    def rows(conv: object, first: int, edits: list[Edit]) -> list[tuple]:
        return [(conv, step, e.name, e.role, e.text, e.cost) for step, e in enumerate(edits, first)]

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, t) for column, t in zip(zip(*out, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conv = search = None
        step = size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if search is None or row["conv_id"] != conv:
                    if search is not None:
                        out += rows(conv, step, search.finish())
                    conv, search, step = row["conv_id"], Search(), 0
                certain = search.add(row["role"], row["text"], row["fault"])
                out += rows(conv, step, certain)
                step, size = step + len(certain), size + len(row["text"])
                if out and (size > BATCH_CHARS or len(out) > BATCH_EDITS):
                    yield batch_of(out)
                    out, size = [], 0
        if search is not None:
            out += rows(conv, step, search.finish())
        if out:
            yield batch_of(out)

    ordered = marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", "role", "text", "fault").mapInArrow(run, f"conv_id {kind}, step long, edit string, role string, text string, cost long")
