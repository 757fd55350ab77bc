"""The repair of chat conversations against a search over all edits. All chats here are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from clinlake.llm.conversations import INITIALS, RepairedConversations, cheapest_edits, checksums

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}


def _searched(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost, and the first of its edit strings, by trying all edits in order of cost."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, i, made = heapq.heappop(heap)
        if not re.fullmatch("s?(ua)*u?", made) or len(made) > len(rows) + 3:
            continue
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", made):
                return cost, audit
        else:
            role, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, made))
            if fault in (0, 3):
                heapq.heappush(heap, (cost + fault, audit + "K", i + 1, made + role))
                for other in "ua":
                    heapq.heappush(heap, (cost + fault + 3, audit + "R", i + 1, made + other))
        for other in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", i, made + other))


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(4)
    for _ in range(300):
        rows = [(draw.choice("suuaa?"), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(1, 6))]
        edits = list(cheapest_edits(bytes(4 * INITIALS.index(role) + fault for role, fault in rows)))
        audit = "".join(letters for letters, _ in edits)
        cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[x] for x in audit)
        cost += sum(3 for (_, fault), (letters, _) in zip(rows, edits) if fault == 3 and "D" not in letters)
        assert (cost, audit) == _searched(rows), rows
        assert re.fullmatch("(s?(ua)+)?", "".join(made for _, made in edits).replace("-", ""))


def test_a_long_sound_conversation_is_kept():
    codes = bytes([4, 8] * 50_000)
    assert sum(letters == "K" for letters, _ in cheapest_edits(codes)) == len(codes)


def _report(spark, rows, schema="conv_id long, turn long, role string, text string"):
    repaired = RepairedConversations(spark.createDataFrame(rows, schema))
    sums = {r["conv"]: r["sha256"] for r in checksums(repaired.rows).collect()}
    return {r["conv"]: (*list(r)[1:], sums.get(r["conv"])) for r in repaired.report.collect()}


def _sha(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_conversations_with_faults(spark):
    found = _report(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Hel"),  # a repeat, a gap and a text that breaks off
        (3, None, "user", None), (3, None, "user", " \t"),
        (4, 5, None, "Who?"), (4, 6, "assistant", "Me."), (4, 7, "user", "Ah. "),
        (None, 1, "user", "lost"),
    ])
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", _sha("user:Hi.", "assistant:Hello!")),
        2: (2, 0, 1, 1, 1, 7, "KDK", _sha("user:Hi.", "assistant:Hel")),
        3: (0, 2, 0, 0, 1, 8, "DD", None),
        4: (0, 0, 0, 0, 1, 6, "RKKI", _sha("user:Who?", "assistant:Me.", "user:Ah. ", "assistant:")),
    }


def test_a_conversation_in_many_parts_equals_one_in_a_single_part(spark):
    draw = random.Random(8)
    rows = [(1, turn, ROLES[draw.choice("suuaa?")], draw.choice(["Yes.", "No", "", f"Text {turn}.", f"Cut {turn}"])) for turn in range(3000)]
    whole = _report(spark, rows)
    seen, codes = set(), []
    for _, _, role, text in rows:
        fault = 1 if not text else 2 if (role, text) in seen else 0 if text.endswith(".") else 3
        seen.add((role, text))
        codes.append(4 * "sua".find(role[0]) + fault if role[0] in "sua" else 12 + fault)
    assert whole[1][6] == "".join(letters for letters, _ in cheapest_edits(bytes(codes)))
    assert whole[1][1:4] == tuple(sum(c % 4 == k for c in codes) for k in (1, 2, 3))


def test_extra_columns_and_no_rows(spark):
    chats = spark.createDataFrame([(1, 0, "user", "Hi.", "x", 5)], "conv_id int, turn int, role string, text string, place string, code int")
    assert [r["audit"] for r in RepairedConversations(chats).report.collect()] == ["KI"]
    none = RepairedConversations(chats.limit(0))
    assert none.report.count() == none.rows.count() == checksums(none.rows).count() == 0
