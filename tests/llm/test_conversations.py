"""Repairs against a search over all edits of short conversations, whole and cut into parts."""

import hashlib
import itertools
import random
import re

import pytest

from wearline.llm import conversations
from wearline.llm.conversations import cheapest_edits, repair_conversations, report_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def best_repair(messages: list[tuple[str, str, str | None]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cheapest repair of (role, text, fault) rows, by trying every edit at every place."""
    best = [(3 * len(messages), "D" * len(messages), [])]

    def extend(at: int, cost: int, edits: str, made: list[tuple[str, str]], inserts: int):
        pair = "".join(r[:1] for r, _ in made)
        if cost > best[0][0] or not SOUND.fullmatch(pair) and not SOUND.fullmatch(pair + "a") and pair != "s":
            return
        if at == len(messages) and SOUND.fullmatch(pair):
            best.append((cost, edits, made))
            best.sort(key=lambda b: b[:2])
        if inserts < 3:
            for role in ("user", "assistant"):
                extend(at, cost + 2, edits + "I", [*made, (role, "")], inserts + 1)
        if at < len(messages):
            role, text, fault = messages[at]
            extend(at + 1, cost + 3, edits + "D", made, 0)
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                extend(at + 1, cost + cut, edits + "K", [*made, (role, text)], 0)
                for new in ("user", "assistant"):
                    extend(at + 1, cost + cut + 2, edits + "R", [*made, (new, text)], 0)

    extend(0, 0, "", [], 0)
    return best[0]


def faults(rows: list[tuple]) -> list[tuple[str, str, str | None]]:
    out, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_every_short_conversation():
    for size in range(6):
        for kinds in itertools.product("0123468" if size < 4 else "0248", repeat=size):
            rows = [("suax"[int(k) // 2] if k != "8" else "u", "t", "blank" if k == "8" else "truncated" if int(k) % 2 else None) for k in kinds]
            edits, cost, _ = cheapest_edits("".join(kinds))
            assert (cost, "".join(edits)) == best_repair(rows)[:2], kinds


@pytest.mark.parametrize("part_turns", [4096, 2])
def test_same_as_trying_every_edit(spark, monkeypatch, part_turns):
    """Made-up conversations with nulls, repeated rows and gaps, also when they are cut every two turns."""
    monkeypatch.setattr(conversations, "PART_TURNS", part_turns)
    rng, rows = random.Random(part_turns), []
    for key in range(150):
        turns = sorted(rng.sample(range(12), rng.randint(1, 6)))
        for turn in [None] * (key % 9 == 0) + turns + turns[:1] * (key % 7 == 0):
            rows.append((key, turn, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                         rng.choice(["Yes.", "No!", "Go on", "", " \n", None, "Why? ", "Fine."]), "x", 0))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kind string, part int").repartition(3)
    repaired = repair_conversations(table)
    found = {r.conv_id: r for r in report_conversations(repaired).collect()}
    assert len(found) == 150
    for key in range(150):
        own = sorted(((-1 if t is None else t, r or " ", " " if x is None else x) for k, t, r, x, *_ in rows if k == key))
        seen = {t for t, *_ in own if t >= 0}
        messages = faults(own)
        cost, edits, made = best_repair(messages)
        initials = [r[0] for _, r, _ in own]
        wrong = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        counts = [sum(f == fault for *_, f in messages) for fault in ("blank", "duplicate", "truncated")]
        digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in made).encode()).hexdigest()
        row = found[key]
        assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit, row.repaired_sha256) == (
            max(seen) - min(seen) + 1 - len(seen), *counts, wrong, cost, edits, digest)


def test_no_rows_and_null_keys(spark):
    table = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 9000, "assistant", "Hello.")], "conv_id long, turn int, role string, text string")
    row = report_conversations(repair_conversations(table)).first()
    assert (row.conv_id, row.gaps, row.audit, row.cost) == (None, 8998, "KK", 0)
    assert report_conversations(repair_conversations(table.where("turn < 0"))).count() == 0


def test_very_long_conversation(spark):
    rows = spark.range(20_001).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    repaired = repair_conversations(rows)
    assert repaired.count() == 5
    row = report_conversations(repaired).first()
    assert (row.audit, row.cost, row.illegal, row.gaps) == ("K" * 20_001 + "I", 2, 0, 0)
