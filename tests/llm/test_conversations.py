"""Repair and prefix tries of conversations, each against a plain version of the same job.

All turns are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import pytest

from geoweave.llm import conversation_repair as repair
from geoweave.llm import prefix_tries as tries

SCHEMA = "conv_id long, turn long, role string, text string, cost string, parent string"


def _turns(rows):
    return [(*r, "clash", None) for r in rows]


def _plain_edits(turns):
    """Least (cost, letters) for (initial, fault) pairs, trying every edit at every turn."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    def keep(best, state, found):
        if state not in best or found < best[state]:
            best[state] = found

    def with_inserts(best):
        for _ in range(8):
            for state, (cost, letters) in list(best.items()):
                keep(best, after[state], (cost + 5, letters + "I"))
        return best

    best = {"": (0, "")}
    for initial, fault in turns:
        then = {}
        for state, (cost, letters) in with_inserts(best).items():
            keep(then, state, (cost + 2, letters + "D"))
            if fault not in (1, 2):
                stays = 5 if fault == 3 else 0
                if initial == after[state] or (initial == "s" and state == ""):
                    keep(then, initial, (cost + stays, letters + "K"))
                keep(then, after[state], (cost + stays + 1, letters + "R"))
        best = then
    best = with_inserts(best)
    return min(best[s] for s in ("", "a") if s in best)


@pytest.mark.parametrize("longest", [1, 3, 40])
def test_edits_match_a_plain_search(longest):
    rng = random.Random(longest)
    for _ in range(150):
        runs = []
        for _ in range(rng.randrange(6)):
            kind = (rng.randrange(4), rng.randrange(4))
            if not runs or runs[-1][:2] != kind:
                runs.append((*kind, rng.randint(1, longest)))
        turns = [("sua?"[i], f) for i, f, n in runs for _ in range(n)]
        assert repair.cheapest_edits(runs) == _plain_edits(turns)


def test_a_very_long_run_is_repaired_in_pieces(monkeypatch):
    runs = [(1, 0, 900), (2, 3, 700), (3, 1, 500)]
    whole = repair.cheapest_edits(runs)
    monkeypatch.setattr(repair, "_PIECE", 7)
    assert repair.cheapest_edits(runs) == whole and len(whole[1].replace("I", "")) == 2100


def test_repaired_conversations(spark):
    long = "word " * 100_000 + "end."
    rows = [
        (1, 0, "system", "Rules."), (1, 1, "user", "Hello?"), (1, 4, "assistant", long), (1, 4, "assistant", long),
        (2, None, "assistant", "First."), (2, 7, "assistant", "Second!"),
        (3, 1, None, None), (3, 2, "user", " \n"),
        (4, 1, "user", "Cut of"), (4, 2, "assistant", "Yes. \t"),
        (None, 1, "user", "Whose?"),
    ]
    turns = spark.createDataFrame(_turns(rows), SCHEMA).repartition(3)
    found = repair.audits(turns)
    by_id = {r.conv_id: r for r in found.collect()}
    assert tuple(by_id[1])[1:] == (2, 0, 1, 0, 1, 2, "KKKD")
    assert tuple(by_id[2])[1:] == (0, 0, 0, 0, 1, 1, "RK")
    assert tuple(by_id[3])[1:] == (0, 2, 0, 0, 1, 4, "DD")
    assert tuple(by_id[4])[1:] == (0, 0, 0, 1, 0, 4, "DD")
    assert tuple(by_id[None])[1:] == (0, 0, 0, 0, 0, 2, "D")
    fixed = repair.repaired_turns(turns, found)
    lines = defaultdict(list)
    for r in sorted(fixed.where("conv_id is not null").collect()):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Rules.", "user:Hello?", f"assistant:{long}"], 2: ["user:First.", "assistant:Second!"]}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(fixed).collect()}
    assert digests == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}


def test_missing_turns_are_inserted(spark):
    said = [(1, i, "user" if i % 2 else "assistant", f"Line {i}.") for i in range(1, 40) if i != 20]
    turns = spark.createDataFrame(_turns(said + [(2, 1, "user", "Alone.")] + [(3, i, "user", f"No {i}.") for i in range(3)]), SCHEMA)
    found = repair.audits(turns)
    assert {r.conv_id: r.audit for r in found.collect()} == {1: "K" * 18 + "DK" + "K" * 17 + "D", 2: "D", 3: "DKR"}
    empty = turns.where("false")
    assert repair.audits(empty).count() == 0 and repair.repaired_turns(empty, repair.audits(empty)).count() == 0


def _plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, said in sorted(conversations.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv_id)
            if d:
                children[tuple(said[: d - 1])].add(tuple(said[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         ",".join(str(c) for c in m if len(conversations[c]) == len(n)))
        for n, m in members.items()
    )


@pytest.mark.parametrize("crowd", [1, 5, 1000])
def test_nodes_match_a_plain_trie(spark, monkeypatch, crowd):
    rng = random.Random(7)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "c", ""])) for _ in range(rng.randrange(7))] for c in range(150)}
    conversations |= {c: [("user", "same opening"), ("assistant", f"own answer {c % 9}")] for c in range(150, 220)}
    conversations |= {300: [("user", "x")] * 60, 301: [("user", "x")] * 61, 302: [("user", "long " * 50_000)]}
    rows = [(c, t if t else None, r or None, x or None) for c, said in conversations.items() for t, (r, x) in enumerate(said)]
    turns = spark.createDataFrame(_turns(rows), SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c, "clash") for c in conversations], "conv_id long, depth string")
    on_path = tries.paths(turns, ids).cache()
    found = tries.prefix_nodes(on_path, crowd).join(tries.end_digests(on_path), tries.NODE, "left").drop(*tries.NODE).collect()
    expected = [(*n[:-1], hashlib.sha256(n[-1].encode()).hexdigest() if n[-1] else None) for n in _plain_trie(conversations)]
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found) == expected


def test_no_conversations_have_no_nodes(spark):
    turns = spark.createDataFrame([], SCHEMA)
    on_path = tries.paths(turns, turns)
    assert tries.prefix_nodes(on_path).count() == 0 and tries.end_digests(on_path).count() == 0


def test_double_arrays_hold_only_their_sequences():
    import numpy as np

    turn = np.array([0, 5, 2, 0, 5, 900, 7, 3])
    start, length = np.array([0, 3, 6, 7]), np.array([3, 3, 1, 1])
    base, check = tries.pack(turn, start, length)
    states = tries.follow(base, check, turn, start, length)
    assert states[0] == states[3] and states[1] == states[4] and len(set(states.tolist())) == 6
    with pytest.raises((KeyError, IndexError)):
        tries.follow(base, check, np.array([5]), np.array([0]), np.array([1]))
