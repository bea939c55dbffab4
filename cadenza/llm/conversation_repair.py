"""Finding the cheapest repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A repaired conversation has an optional system turn and then pairs of a user
and an assistant turn, or no turns at all.  What a repair costs only depends on
each turn's role and fault, so a conversation counts as a short text with a
letter per turn, its signature.

Signatures form an automaton whose paths share all that follows: a node stands
for the rest of a signature, whatever came before.  For each node and state of
the grammar the least cost of that rest, and the edit that begins the best
repair, follow from those of the next node.  Signatures are sorted from their
ends, so equal ends lie next to each other: a task computes each node once and
only holds those of the signature at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.expressions import SPACE, cut

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: A turn that breaks off costs this if it stays.
TRUNCATED_COST = 1
#: What may come next in each state of the grammar: at the beginning, after a system, a user and an assistant turn.
GRAMMAR = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
#: Roles that edits give.
ROLES = {"u": "user", "a": "assistant"}
#: Signatures of up to so many letters in all are sent to all executors.
SENT_LETTERS = 4_000_000


class Node(NamedTuple):
    """By state of the grammar: the least cost of the rest of a signature, and the first edit of the best repair."""

    costs: tuple[float, ...]
    edits: tuple[str, ...]


def _with_insertions(found: list[tuple[float, str]]) -> Node:
    """The node for the best that can be done in each state without a new turn; equal costs go by the edits' letters."""
    for _ in GRAMMAR:  # more new turns in a row lead back to a state at a higher cost
        for state, follows in enumerate(GRAMMAR):
            found[state] = min([found[state], *((COSTS[INSERT] + found[to][0], INSERT) for role, to in follows.items() if role in ROLES)])
    return Node(*zip(*found))


END = _with_insertions([(0, "") if state in COMPLETE else (float("inf"), "") for state in range(len(GRAMMAR))])


def node_before(letter: str, rest: Node) -> Node:
    """The node of a turn and the rest behind it.

    ``letter`` is the first one of the turn's role, a capital if the turn
    breaks off, or x if it has to go.
    """
    found = []
    for state, follows in enumerate(GRAMMAR):
        options = [(COSTS[DELETE] + rest.costs[state], DELETE)]
        if letter != "x":
            stays = TRUNCATED_COST if letter.isupper() else 0
            if letter.lower() in follows:
                options.append((COSTS[KEEP] + stays + rest.costs[follows[letter.lower()]], KEEP))
            options += [(COSTS[REROLE] + stays + rest.costs[to], REROLE) for role, to in follows.items() if role in ROLES]
        found.append(min(options))
    return _with_insertions(found)


def best_edits(signature: str, nodes: list[Node]) -> list[tuple[str, int | None, str | None]]:
    """Each edit with the turn it is applied to (from 1) and the role it gives; ``nodes`` has the end first."""
    steps, state, turn = [], 0, 1
    while edit := nodes[len(signature) + 1 - turn].edits[state]:
        role = next((r for r in GRAMMAR[state] if r in ROLES), None) if edit in (INSERT, REROLE) else None
        steps.append((edit, None if edit == INSERT else turn, ROLES.get(role)))
        if edit != DELETE:
            state = GRAMMAR[state][role or signature[turn - 1].lower()]
        turn += edit != INSERT
    return steps


def solve_signatures(signatures: DataFrame) -> DataFrame:
    """``signature``, ``cost``, ``audit`` (the letters of the best edits) and ``steps`` for distinct signatures."""
    step = T.StructType([T.StructField("edit", T.StringType()), T.StructField("turn", T.LongType()), T.StructField("role", T.StringType())])
    schema = T.StructType([T.StructField("signature", T.StringType()), T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()), T.StructField("steps", T.ArrayType(step))])
    steps_type = pa.list_(pa.struct([("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string())]))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, nodes = "", [END]
        for batch in batches:
            for reversed_one in batch.column("reversed").to_pylist():
                del nodes[len(commonprefix([before, reversed_one])) + 1 :]
                for letter in reversed_one[len(nodes) - 1 :]:
                    nodes.append(node_before(letter, nodes[-1]))
                before, signature = reversed_one, reversed_one[::-1]
                steps = best_edits(signature, nodes)
                rows = [[signature], [int(nodes[-1].costs[0])], ["".join(s[0] for s in steps)]]
                found = [{"edit": e, "turn": t, "role": r} for e, t, r in steps]
                yield pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array([found], steps_type)], schema.names)

    ordered = signatures.select(F.reverse("signature").alias("reversed")).repartitionByRange("reversed").sortWithinPartitions("reversed")
    return ordered.mapInArrow(solve, schema)


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with their ``place`` in the conversation and first fault.

    Turns go by number, those without one first, and equal numbers by role and
    text.  ``fault`` is ``blank`` (nothing but white space), ``duplicate``
    (role and text came before), ``truncated`` (the last character behind
    which only white space follows is none of ``.!?``) or null.  ``illegal``
    says that the role can't follow the one before, and ``gap`` how many turn
    numbers are missing between the two.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    fault = F.when(blank, "blank").when(copy > 1, "duplicate").when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated")
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(order), initial)
    gap = F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0))
    return filled.select("*", F.row_number().over(order).cast("long").alias("place"), fault.alias("fault"), (~pair.isin("su", "ua", "au")).alias("illegal"), gap.alias("gap"))


def _letter(role: Column, fault: Column) -> Column:
    initial = F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(initial)).otherwise(initial)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and best repair of each conversation, and the turns of the repaired ones.

    The first result has a row per ``conv_id``: ``gaps`` (turn numbers that are
    missing), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (turns whose
    role can't follow the one before), ``cost`` and ``audit``, the letters of
    the cheapest edits in order: Delete, Insert, Keep, Rerole.  Of equally cheap
    ones it is the first in the order of letters.  The second has ``conv_id``,
    ``place`` (from 1), ``role`` and ``text``; new turns have an empty text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out.  A null role or text counts as a space, and turns without a
    ``conv_id`` as one conversation.  Equal rows are duplicates of each other.
    Texts may have any length.  An empty table gives empty results.

    A conversation is put in order by one task, which keeps what doesn't fit
    into memory on disk.  From then on only a letter per turn is gathered.
    """
    marked = cut(find_faults(turns))
    letters = F.sort_array(F.collect_list(F.struct("place", _letter(F.col("role"), F.col("fault")).alias("letter"))))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    found = cut(
        marked.groupBy("conv_id").agg(
            F.coalesce(F.sum("gap"), F.lit(0)).alias("gaps"), count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"),
            F.array_join(letters["letter"], "").alias("signature"),
        )
    )
    distinct = found.select("signature").distinct()
    solved = cut(solve_signatures(distinct))
    size = solved.agg(F.sum(F.char_length("signature"))).first()[0] or 0
    best = found.join(F.broadcast(solved) if size <= SENT_LETTERS else solved, "signature")
    steps = best.select("conv_id", F.posexplode("steps").alias("step", "s")).where(F.col("s.edit") != DELETE)
    kept = marked.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), F.col("role").alias("_role"), "text")
    joined = steps.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("s.turn") == F.col("_place")), "left")
    repaired = joined.select("conv_id", (F.col("step") + 1).alias("place"), F.coalesce("s.role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return best.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), repaired
