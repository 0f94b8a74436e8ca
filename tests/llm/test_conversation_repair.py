"""Conversation repair against a plain search over all edits. All turns are made up."""

import hashlib
import random

from oddsmith.llm.conversation_repair import SYMBOLS, BlockTables, repair_conversations, summarise_repairs

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
"""By what the conversation ends with: the roles that may follow."""


def cheapest(turns):
    """(cost, edits, repaired lines) by dynamic programming over whole edit strings. ``turns``
    are (role, text, fault)."""

    def with_inserts(layer):
        for _ in range(3):
            for state, (cost, edits, lines) in list(layer.items()):
                role = "a" if state == "u" else "u"
                new = (cost + 3, edits + "I", lines + ({"u": "user", "a": "assistant"}[role] + ":",))
                layer[role] = min(layer.get(role, new), new)
        return layer

    layer = with_inserts({"": (0, "", ())})
    for role, text, fault in turns:
        found = {}
        for state, (cost, edits, lines) in layer.items():
            options = [(state, 4, "D", ())]
            if fault not in ("blank", "duplicate"):
                left = 3 * (fault == "truncated")
                if role[:1] in AFTER[state]:
                    options.append((role[:1], left, "K", (f"{role}:{text}",)))
                options += [(to, left + 3, "R", (f"{name}:{text}",)) for to, name in (("u", "user"), ("a", "assistant")) if to in AFTER[state]]
            for to, price, edit, line in options:
                new = (cost + price, edits + edit, lines + line)
                found[to] = min(found.get(to, new), new)
        layer = with_inserts(found)
    return min(layer[state] for state in ("", "a") if state in layer)


def summary(rows):
    """What a conversation's (turn, role, text) rows should be summarised as."""
    rows = [(t, r or "", x or "") for t, r, x in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.sha256(row[2].encode()).digest()))
    seen, turns = set(), []
    for _, role, text in rows:
        words = text.encode().split()
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1][-1:] not in (b".", b"!", b"?") else None
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, edits, lines = cheapest(turns)
    numbers = {t for t, _, _ in rows if t is not None}
    faults = [fault for _, _, fault in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_block_tables_find_the_first_cheapest_edits():
    tables, rng = BlockTables(), random.Random(4)
    for _ in range(2000):
        symbols = "".join(rng.choices(SYMBOLS, k=rng.randrange(15)))
        turns = [(s.lower(), "", "blank" if s == "x" else "truncated" if s.isupper() else None) for s in symbols]
        cost, edits = tables.repair(symbols)
        assert (cost, "".join(filter(str.isupper, "".join(edits)))) == cheapest(turns)[:2]


def test_repairs_equal_a_search_over_all_edits(spark):
    rng, rows = random.Random(9), []
    for conversation in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why", f"Number {turn}.", f"Line {turn}\nand more?\n ", " \t", "", None, "Ends in a wide space. "])
            rows += [(conversation, rng.choice([turn, turn, turn, turn + 2000, None]), role, text, "clash", "clash")] * rng.choice([1, 1, 1, 2])
    rows += [(500, turn, "user" if turn % 2 else "assistant", f"Long talk {turn}.", "clash", "clash") for turn in range(1100)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "No conversation.", "", "")], "conv_id long, turn int, role string, text string, part string, place string")
    want = {}
    for key, turn, role, text, *_ in rows:
        want.setdefault(key, []).append((turn, role, text))
    edits = repair_conversations(table)
    got = {row[0]: tuple(row[1:]) for row in summarise_repairs(edits).collect()}
    assert got == {key: summary(turns) for key, turns in want.items()}
    assert summarise_repairs(repair_conversations(table.limit(0))).count() == 0
