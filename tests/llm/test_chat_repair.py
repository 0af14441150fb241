import hashlib
import heapq
import random
import re
from itertools import product

import numpy as np
import pytest

from tabsynth.llm.chat_repair import apply_repairs, block_tables, cheapest_edits, digest_turns, plan_repairs


def by_search(turns: list[int]) -> tuple[int, str]:
    """Cheapest edits by trying them in order of cost, then of the alphabet."""
    heap = [(0, "", 0, "")]  # cost, edits, turns read, roles written
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles) or cost > 4 * len(turns):
            continue
        heap_more = [(3, "I", i, r) for r in "ua"]
        if i < len(turns):
            role, fault = "?sua"[turns[i] % 4], turns[i] // 4
            heap_more.append((4, "D", i + 1, ""))
            if fault not in (1, 2):
                extra = 3 if fault == 3 else 0
                heap_more += [(extra, "K", i + 1, role)] + [(3 + extra, "R", i + 1, r) for r in "ua" if r != role]
        for more, edit, j, role in heap_more:
            heapq.heappush(heap, (cost + more, edits + edit, j, roles + role))


def test_few_vectors():
    assert len(block_tables()[0]) < 100


def test_all_short_conversations_equal_a_search():
    codes = [0, 1, 2, 3, 4, 13, 14, 15]
    for n in range(4):
        for turns in product(codes, repeat=n):
            assert cheapest_edits(np.array(turns, dtype=np.uint8)) == by_search(list(turns)), turns


@pytest.mark.parametrize("seed", range(30))
def test_longer_conversations_equal_a_search(seed):
    rng = random.Random(seed)
    turns = [rng.choice([0, 1, 2, 2, 3, 3, 2, 3, 6, 14, 15]) for _ in range(rng.randint(4, 9))]
    assert cheapest_edits(np.array(turns, dtype=np.uint8)) == by_search(turns)


# Chat turns made up for this test, with faults on purpose.
CHATS = [
    ("a", 0, "system", "Be brief."), ("a", 1, "user", "Hello?"), ("a", 2, "assistant", "Hi!"),
    ("b", 0, "user", "One?"), ("b", 0, "user", "One?"), ("b", 3, "assistant", "cut off"), ("b", None, "user", " \n"),
    ("c", 5, "user", "Alone."), ("d", 1, "assistant", ""), (None, 1, "user", "No id."), (None, 2, "tool", "42. \t"),
    ("e", None, None, None), ("f", 2, "", "No role."), ("f", 3, "assistant", "Yes."),
]


def test_faults_edits_and_repaired_turns(spark):
    chats = spark.createDataFrame([(*c, "x", 1) for c in CHATS], "conv_id string, turn int, role string, text string, audit string, code int")
    repairs = plan_repairs(chats)
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert got == {
        "a": (0, 0, 0, 0, 0, 0, "KKK"),
        "b": (2, 1, 1, 1, 2, 11, "DKDK"),
        "c": (0, 0, 0, 0, 0, 3, "KI"),
        "d": (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 1, 3, "KR"),
        "e": (0, 1, 0, 0, 0, 4, "D"),
        "f": (0, 0, 0, 0, 1, 3, "RK"),
    }
    turns = apply_repairs(chats, repairs)
    texts = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {
        "a": ["system:Be brief.", "user:Hello?", "assistant:Hi!"],
        "b": ["user:One?", "assistant:cut off"],
        "c": ["user:Alone.", "assistant:"],
        None: ["user:No id.", "assistant:42. \t"],
        "f": ["user:No role.", "assistant:Yes."],
    }
    digests = {r.conv_id: r.sha256 for r in digest_turns(turns).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_one_long_conversation_over_many_batches(spark):
    n = 30_001  # more turns than an Arrow batch holds
    chats = spark.range(n).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    repairs = plan_repairs(chats)
    row = repairs.first()
    assert (row.cost, row.audit) == (3, "K" * n + "I")
    want = "\n".join([f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(n)] + ["assistant:"])
    assert digest_turns(apply_repairs(chats, repairs)).first().sha256 == hashlib.sha256(want.encode()).hexdigest()


def test_empty_table(spark):
    chats = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    repairs = plan_repairs(chats)
    assert repairs.isEmpty() and digest_turns(apply_repairs(chats, repairs)).isEmpty()
