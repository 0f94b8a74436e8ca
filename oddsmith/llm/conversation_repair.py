"""Repair of the role structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Each turn is one symbol (its role, and whether it is cut short or must go), and
the cheapest edits follow from a small automaton: for each of its states, the least cost of
repairing the rest of the conversation. These costs, less their minimum, take few values, so the
step over every block of four symbols is computed once. A conversation is read block by block
from its end by table lookup; then its blocks are opened again in the opposite direction, where
the costs of the rest are known and the first of several equally cheap edits can be chosen.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oddsmith.llm.common import WHITE_SPACE, landed

RETYPE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
"""Costs of giving a turn another role, of deleting it, of inserting one and of leaving a turn
that ends in mid-sentence. Keeping a turn is free."""

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
"""What the repaired conversation ends with so far."""

TURNS_A_PART = 1024
"""Turn numbers per part, in which a long conversation's rows are dealt to tasks."""

SYMBOLS = "suaoSUAOx"
"""System, user, assistant or other role, sound or (upper case) cut short; ``x`` must go."""

BLOCK = 4


def _next_state(state: int, role: str) -> int | None:
    """Where a turn of ``role`` leads, if it may stand there."""
    if role == "s":
        return SYSTEM if state == EMPTY else None
    if role == "u":
        return None if state == USER else USER
    return ASSISTANT if state == USER else None


def _edits(state: int, symbol: str):
    """The edits of one symbol in ASCII order: letter, new role if any, cost and next state."""
    yield "D", None, DELETE, state
    if symbol == "x":
        return
    left = CUT_SHORT if symbol.isupper() else 0
    kept = _next_state(state, symbol.lower()) if symbol.lower() != "o" else None
    if kept is not None:
        yield "K", None, left, kept
    missing = "a" if state == USER else "u"
    yield "R", missing, RETYPE + left, _next_state(state, missing)


def _insert(state: int) -> tuple[str, int]:
    missing = "a" if state == USER else "u"
    return missing, _next_state(state, missing)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Lowers each state's cost to what inserted turns allow."""
    costs = list(costs)
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_insert(state)[1]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class BlockTables:
    """The step over each symbol and over each block of ``BLOCK`` symbols, for every vector of
    normalised costs that can occur, and the edits to trace with."""

    def __init__(self):
        end = _with_inserts([0, 99, 99, 0])
        self.vectors, known, steps = [end], {end: 0}, []
        for vector in self.vectors:  # grows while it is read
            row = []
            for symbol in SYMBOLS:
                costs = _with_inserts([min(cost + vector[after] for _, _, cost, after in _edits(state, symbol)) for state in range(4)])
                least = min(costs)
                rest = tuple(c - least for c in costs)
                if rest not in known:
                    known[rest] = len(self.vectors)
                    self.vectors.append(rest)
                row.append((known[rest], least))
            steps.append(row)
        self.step = np.array(steps)[:, :, 0]
        self.added = np.array(steps)[:, :, 1]
        blocks = np.array(list(itertools.product(range(len(SYMBOLS)), repeat=BLOCK)))
        vector = np.repeat(np.arange(len(self.vectors))[:, None], len(blocks), axis=1)
        cost = np.zeros_like(vector)
        for place in reversed(range(BLOCK)):
            cost += self.added[vector, blocks[:, place]]
            vector = self.step[vector, blocks[:, place]]
        self.block_step, self.block_cost = vector.tolist(), cost.tolist()
        self._traced: dict[tuple[int, int, int], tuple[str, int]] = {}

    def _trace(self, state: int, symbol: int, after: int) -> tuple[str, int]:
        """The first of the cheapest edits of a symbol in ``state`` when the rest of the
        conversation costs vector ``after``: inserted roles, then the edit and a new role."""
        found = self._traced.get((state, symbol, after))
        if found is None:
            rest, here = self.vectors[after], self.vectors[self.step[after, symbol]]
            least, edits, now = int(self.added[after, symbol]), "", state
            while found is None:
                options = {letter: (f"{letter}{role or ''}", to) for letter, role, cost, to in _edits(now, SYMBOLS[symbol]) if cost + rest[to] == here[now] + least}
                role, to = _insert(now)
                if "D" not in options and INSERT + here[to] == here[now]:
                    edits, now = f"{edits}I{role}", to
                else:
                    edit, to = options[min(options)]
                    found = edits + edit, to
            self._traced[state, symbol, after] = found
        return found

    def repair(self, symbols: str) -> tuple[int, list[str]]:
        """The least cost, and for each symbol its edits with those before it; inserts at the
        end go with the last symbol. Letters are D, I, K and R; a new role follows as u or a."""
        codes = [SYMBOLS.index(s) for s in symbols]
        first = len(codes) % BLOCK
        vector, cost, blocks = 0, 0, []
        for start in range(len(codes) - BLOCK, -1, -BLOCK):
            blocks.append((codes[start : start + BLOCK], vector))
            number = 0
            for code in blocks[-1][0]:
                number = number * len(SYMBOLS) + code
            cost += self.block_cost[vector][number]
            vector = self.block_step[vector][number]
        blocks.append((codes[:first], vector))
        for code in reversed(codes[:first]):
            cost += int(self.added[vector, code])
            vector = self.step[vector, code]
        cost += self.vectors[vector][EMPTY]

        edits: list[str] = []
        state = EMPTY
        for block, after in reversed(blocks):
            rest = [after]
            for code in reversed(block[1:]):
                rest.append(int(self.step[rest[-1], code]))
            for code, known in zip(block, reversed(rest)):
                edit, state = self._trace(state, code, known)
                edits.append(edit)
        while edits and state not in (EMPTY, ASSISTANT):
            role, state = _insert(state)
            edits[-1] += f"I{role}"
        return cost, edits


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Finds the cheapest edits that give every conversation a sound structure.

    Rows are taken by turn, null turns first, then by role and a digest of the text. A row is
    ``blank`` (no text but white space), else ``duplicate`` (role and text stood earlier in the
    conversation), else ``truncated`` (its last character but white space is none of ``.!?``).
    Blank and duplicate rows are deleted. Of equally cheap repairs the one whose edits come
    first in ASCII order is taken.

    Returns one row per edit: the conversation, ``place`` (from 0), ``edit`` (D for deleted, I
    for inserted, K for kept, R for another role), ``fault`` or null, ``turn`` and ``old_role``
    (null for inserted rows), ``role`` and ``text`` (those after the repair; of deleted rows
    those before), and ``cost``. Null roles and texts count as empty, rows without conversation
    are left out, as are other columns.
    """
    digest = F.unhex(F.sha2("text", 256))
    part = F.coalesce(F.floor(F.col("turn") / TURNS_A_PART), F.lit(-(2**62)))
    named = rows.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text")))
    )
    place = F.row_number().over(Window.partitionBy("conversation", "part").orderBy(F.asc_nulls_first("turn"), "role", "digest"))
    placed = landed(named.withColumns({"part": part, "digest": digest}).withColumn("row", place), "turns")

    # Only groups of equal rows are joined back, and these are narrow.
    same = ["conversation", "role", "digest"]
    repeated = placed.groupBy(*same).agg(F.min(F.struct("part", "row")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    last = F.regexp_extract("text", f"([^{WHITE_SPACE}])[{WHITE_SPACE}]*$", 1)
    fault = F.when(last == "", "blank").when(F.struct("part", "row") > F.col("first"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    checked = placed.join(repeated, same, "left").withColumn("fault", fault)

    symbols = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", symbol.alias("symbol")))), lambda x: x["symbol"]), "")
    parts = checked.groupBy("conversation", "part").agg(symbols.alias("symbols"))
    whole = parts.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("part", "symbols"))).alias("parts"))
    tables = rows.sparkSession.sparkContext.broadcast(BlockTables())
    kind = rows.schema[conversation].dataType.simpleString()

    def solve(batches):
        for batch in batches:
            for number, parts in enumerate(batch.column("parts")):
                parts = parts.as_py()
                _, edits = tables.value.repair("".join(p["symbols"] for p in parts))
                places = np.cumsum([0, *(sum(map(str.isupper, e)) for e in edits)])
                start = 0
                for part in parts:
                    end = start + len(part["symbols"])
                    size = end - start
                    columns = [pa.repeat(batch.column("conversation")[number], size), pa.repeat(part["part"], size), pa.array(range(1, size + 1), pa.int32())]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(places[start:end]), pa.array(edits[start:end], pa.string())], ["conversation", "part", "row", "place", "edits"])
                    start = end

    solved = whole.mapInArrow(solve, f"conversation {kind}, part long, row int, place long, edits string")
    edits = F.posexplode(F.regexp_extract_all("edits", F.lit("([DIKR][ua]?)"), F.lit(1))).alias("after", "edit")
    done = checked.join(solved, ["conversation", "part", "row"]).select("*", edits)
    inserted = F.col("edit").startswith("I")
    new_role = F.when(F.endswith("edit", F.lit("u")), "user").when(F.endswith("edit", F.lit("a")), "assistant")
    letter = F.substring("edit", 1, 1)
    price = F.when(letter == "D", DELETE).when(inserted, INSERT).otherwise(F.when(letter == "R", RETYPE).otherwise(0) + F.when(F.col("fault") == "truncated", CUT_SHORT).otherwise(0))
    return done.select(
        F.col("conversation").alias(conversation),
        (F.col("place") + F.col("after")).alias("place"),
        letter.alias("edit"),
        *(F.when(~inserted, F.col(old)).alias(new) for old, new in (("fault", "fault"), ("turn", "turn"), ("role", "old_role"))),
        F.coalesce(new_role, "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        price.cast("long").alias("cost"),
    )


def summarise_repairs(edits: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation from the edits of ``repair_conversations``.

    ``gaps`` (turn numbers missing between the least and the greatest), counts of ``blank``,
    ``duplicate`` and ``truncated`` rows, ``illegal`` (neighbouring old roles that may not
    follow each other), ``cost``, ``audit`` (all edits) and ``repaired_sha256``, a digest of the
    repaired ``role:text`` lines. Rows stream through in order, so no text is held longer than
    its digest takes, however long the conversation.
    """
    kind = edits.schema[conversation].dataType.simpleString()
    names = ["place", "edit", "fault", "turn", "old_role", "role", "text", "cost"]
    counted = ["blank", "duplicate", "truncated"]

    def summarise(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for key, group in itertools.groupby(rows, key=lambda row: row[0]):
            found, audit, digest = dict.fromkeys(["gaps", *counted, "illegal", "cost"], 0), [], hashlib.sha256()
            last_turn = last_role = None
            lines = 0
            for _, _, edit, fault, turn, old_role, role, text, cost in group:
                audit.append(edit)
                found["cost"] += cost
                if fault:
                    found[fault] += 1
                if turn is not None:
                    found["gaps"] += 0 if last_turn is None else max(turn - last_turn - 1, 0)
                    last_turn = turn
                if edit != "I":
                    found["illegal"] += last_role is not None and last_role[:1] + old_role[:1] not in ("su", "ua", "au")
                    last_role = old_role
                if edit != "D":
                    digest.update(("\n" if lines else "").encode() + f"{role}:{text}".encode())
                    lines += 1
            yield pa.RecordBatch.from_pylist([{conversation: key, **found, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}])

    ordered = edits.select(conversation, *names).repartition(conversation).sortWithinPartitions(conversation, "place")
    counts = ", ".join(f"{name} long" for name in ["gaps", *counted, "illegal", "cost"])
    return ordered.mapInArrow(summarise, f"{conversation} {kind}, {counts}, audit string, repaired_sha256 string")
