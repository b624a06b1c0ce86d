"""The prefix trie and the repair of conversations, compared with plain Python.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

from turbofleet.llm import conversation_repair
from turbofleet.llm.conversation_trie import prefix_trie
from turbofleet.llm.queries import repair_audit

TURNS = "conv_id long, turn long, role string, text string, depth string, words string"


def ordered(rows):
    """The (role, text) of each conversation in order."""
    by_conv = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conv[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in by_conv.items()}


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        below = [subtree(c) for c in children[node]]
        saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        yield min(convs), len(node), parent, len(convs), len(children[node]), *subtree(node), hashlib.sha256(ends.encode()).hexdigest()


def check_trie(spark, rows, more=()):
    listed = spark.createDataFrame([(c,) for c in more], "conv_id long")
    found = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS), listed).collect()]
    assert sorted(found, key=str) == sorted(plain_trie({**{c: [] for c in more}, **ordered(rows)}), key=str)
    return found


def test_trie_of_branching_conversations(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(-5, 90):
        for turn in range(rng.randrange(6)):
            rows.append((conv * 30000, turn, rng.choice(["user", "assistant"]), rng.choice(["one", "two  words", ""]), "x", None))
    rows += [(7, t, "user", f"line {t}", "x", None) for t in range(40)]  # a long one that no other follows
    rows += [(c, t, "user", "copy", "x", None) for c in (900001, 5, 30001) for t in range(3)]
    rows += [(11, None, None, None, "x", None)]
    rows += [(12, 0, "user", "a", "x", None), (12, 0, "user", "a", "x", None), (12, 0, "assistant", "a", "x", None)]
    check_trie(spark, rows, more=[-1, 5, 400])


def test_trie_edge_cases(spark):
    assert check_trie(spark, []) == []
    assert check_trie(spark, [], more=[4, 2])[0][:7] == (2, 0, None, 2, 0, 1, 0)
    assert len(check_trie(spark, [(1, 0, "user", "only", "x", None)])) == 2
    unnamed = spark.createDataFrame([(None, 0, "user", "a", "x", None)], TURNS)
    assert prefix_trie(unnamed).collect() == []


def plain_repair(turns):
    """(cost, initials) of the best repair, searched from the end with whole strings."""
    seen, faults = set(), []
    for role, text in turns:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    nexts = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, state, inserts):
        options = [(0, "")] if i == len(turns) and state in ("", "a") else []
        if inserts < 3:
            cost, rest = best(i, nexts[state][-1], inserts + 1)
            options.append((cost + 2, "I" + rest))
        if i < len(turns):
            cost, rest = best(i + 1, state, 0)
            options.append((cost + 3, "D" + rest))
            if faults[i] not in ("blank", "duplicate"):
                late = faults[i] == "truncated"
                for initial in nexts[state]:
                    cost, rest = best(i + 1, initial, 0)
                    if turns[i][0][:1] == initial:
                        options.append((cost + late, "K" + rest))
                    elif initial != "s":
                        options.append((cost + late + 2, "R" + rest))
        return min(options, default=(10**9, ""))

    return best(0, "", 0), faults


def test_repair_equals_whole_search(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(400):
        for turn in range(rng.randrange(1, 11)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", " ", "other"])
            rows.append((conv, turn, role, rng.choice(["Yes.", "No!", "cut of", " \n", "", "Why? \t"]), "x", None))
    table = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in repair_audit(table, table.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))).collect()}
    assert len(found) == len({r[0] for r in rows}) + 1
    for conv, turns in ordered(rows).items():
        (cost, initials), faults = plain_repair(turns)
        row = found[conv]
        assert (row.cost, row.audit) == (cost, initials), turns
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        left = iter(turns)
        repaired = []
        for edit in initials:
            role, text = ("", "") if edit == "I" else next(left)
            if edit in "IR":
                role = "assistant" if repaired and repaired[-1][0] == "u" else "user"
            if edit != "D":
                repaired.append(f"{role}:{text}")
        assert row.repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()
    assert tuple(found[999])[1:-1] == (0, 0, 0, 0, 0, 0, "")


def test_repair_keeps_only_the_undecided_edits():
    search, kept, done = conversation_repair.Search(), 0, 0
    for i in range(4000):
        # Sound turns, then only blank ones, then sound ones that begin with the wrong role.
        role, fault = ("assistant" if i % 2 else "user", None) if i < 1000 else ("user", "blank") if i < 2000 else ("user" if i % 2 else "assistant", None)
        done += len(search.add(role, "Text.", fault))
        kept = max(kept, i + 1 - done)
    assert kept < 10
    assert done + len(search.finish()) >= 4000


def test_gaps_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hm.", "x", None), (1, 4, "assistant", "Ah.", "x", None), (1, None, None, None, "x", None), (2, None, "user", "A.", "x", None), (None, 1, "user", "B.", "x", None)]
    table = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in repair_audit(table, table.where("conv_id > 0")).collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit) == (3, 1, "DKK")
    assert (found[2].gaps, found[2].audit, found[2].cost) == (0, "KI", 2)
    assert repair_audit(table.where("turn > 9"), table.where("turn > 9")).collect() == []
