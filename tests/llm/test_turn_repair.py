import hashlib
import itertools
import random
import re

import pytest

from adledger.llm import turn_repair
from adledger.llm.turn_repair import conversation_digests, repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, cost int"


def cheapest_edits(kinds):
    """Every edit sequence that costs no more than deleting all turns, tried by plain recursion."""
    best = [(2 * len(kinds), "D" * len(kinds))]

    def go(place, roles, cost, audit):
        if cost > best[0][0]:
            return
        if place == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, audit))
        for role in "ua":
            go(place, roles + role, cost + 5, audit + "I")
        if place < len(kinds):
            kind = kinds[place]
            go(place + 1, roles, cost + 2, audit + "D")
            if kind != "x":
                stays = cost + 5 * kind.isupper()
                go(place + 1, roles + kind.lower(), stays, audit + "K")
                for role in "ua":
                    go(place + 1, roles + role, stays + 1, audit + "R")

    go(0, "", 0, "")
    return best[0]


def test_cheapest_edits_equal_all_edits_tried():
    for size in range(5):
        for kinds in itertools.product("suaoSUAx", repeat=size):
            assert turn_repair.whole_repair([turn_repair.piece_repairs("".join(kinds))]) == cheapest_edits(kinds)


def test_pieces_join_to_the_repair_of_the_whole():
    rng = random.Random(2)
    for _ in range(200):
        kinds = "".join(rng.choice("suaouauaSUAOxx") for _ in range(rng.randrange(2, 14)))
        cuts = sorted(rng.sample(range(len(kinds) + 1), 2))
        parts = [kinds[: cuts[0]], kinds[cuts[0] : cuts[1]], kinds[cuts[1] :]]
        whole = turn_repair.whole_repair([turn_repair.piece_repairs(kinds)])
        assert turn_repair.whole_repair([turn_repair.piece_repairs(p) for p in parts]) == whole


def expected(rows):
    """Report and repaired turns of one conversation, row by row."""
    rows = sorted(
        ((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]),
    )
    kinds, faults, seen = "", [], set()
    for _, role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None
        fault = fault or (None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
        faults.append(fault)
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        kinds += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, audit = turn_repair.whole_repair([turn_repair.piece_repairs(kinds)])
    roles = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    lines, left = [], list(rows)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else left.pop(0)
        if edit != "D":
            before = lines[-1][0][:1] if lines else ""
            lines.append((role if edit == "K" else "assistant" if before == "u" else "user", text))
    report = (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit)
    return report, lines


@pytest.mark.parametrize("piece_rows", [256, 3])
def test_repairs_follow_the_rules(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(turn_repair, "PIECE_ROWS", piece_rows)
    rng = random.Random(piece_rows)
    rows = []  # invented chat turns, some deliberately broken
    for conv in [None, *range(40)]:
        for turn in range(rng.choice([1, 2, 3, 6, 11])):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", None, ""])
            text = rng.choice(["Yes.", "No!", f"Line {turn}.", f"Cut {turn}", " \n", "", None, "é?\n", "Why?"])
            rows.append((conv, rng.choice([turn, turn, turn + 2, None]), role, text, 7))
    rows += rows[3:6]
    report, turns = repair_conversations(spark.createDataFrame(rows, COLUMNS))
    reports = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    repaired = {}
    for t in sorted(turns.collect(), key=lambda t: t.position):
        repaired.setdefault(t.conv_id, []).append((t.role, t.text))
        assert t.position == len(repaired[t.conv_id]) - 1
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(turns).collect()}
    for conv in {r[0] for r in rows}:
        want, lines = expected([r[1:4] for r in rows if r[0] == conv])
        assert reports[conv] == want
        assert repaired.get(conv, []) == lines
        assert digests.get(conv) == (
            hashlib.sha256("\n".join(":".join(p) for p in lines).encode()).hexdigest() if lines else None
        )
    assert set(reports) == {r[0] for r in rows}


def test_a_table_without_rows(spark):
    report, turns = repair_conversations(spark.createDataFrame([], COLUMNS))
    assert report.collect() == turns.collect() == conversation_digests(turns).collect() == []
