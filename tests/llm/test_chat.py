"""Chat formatting: exact round trips, the loss mask and the order of turns."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from metrolens.llm.chat import DEFAULT, ChatTemplate, chat_digests, format_chats

SCHEMA = "conv_id long, turn long, role string, text string, segments string, place string"
PARTS = ["\\", "#", "### ", ": ", ":", "</turn>", "</turn>\n", "<", "</tur", "\n", "user", "é", "🙂", " "]


@given(st.lists(st.tuples(st.lists(st.sampled_from(PARTS)).map("".join), st.lists(st.sampled_from(PARTS)).map("".join))))
def test_markers_in_texts_are_read_back(turns):
    t = DEFAULT
    formatted = "".join(t.opening + t.escaped(r, t.naming) + t.naming + t.escaped(x, t.closing) + t.closing for r, x in turns)
    assert list(t.turns(formatted)) == turns


def test_ambiguous_markers_are_refused():
    for marker in ("", "\\end", "<<end", "a\\b"):
        with pytest.raises(ValueError):
            ChatTemplate(closing=marker)


def test_digests_match_the_turns(spark):
    # Made-up chat turns, odd ones included.
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "", "a: b", None]), rng.choice([None, "", "".join(rng.choices(PARTS, k=9)), "x" * 50_000]), "s", "p") for c in range(60) for t in range(rng.randint(1, 6))]
    rows += rows[:5] + [(None, None, "user", "no id", None, None), (7, None, "user", "no turn", None, None)]
    rows += [(100, 2, "assistant", "hi", None, None), (100, 1, "user", "hello", None, None)]
    got = {r["conv_id"]: tuple(r)[1:] for r in chat_digests(format_chats(spark.createDataFrame(rows, SCHEMA))).collect()}
    expected = {}
    for c in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, r or "", x or "") for i, t, r, x, *_ in rows if i == c))
        whole = "".join(f"{r}\n{x}\n" for *_, r, x in own)
        loss = "".join(x for *_, r, x in own if r == "assistant")
        expected[c] = (len(own), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert {c: g[:4] for c, g in got.items()} == expected
    assert got[100][5] and not got[None][5]


@pytest.mark.parametrize("roles, wrong", [
    (["system", "user", "assistant"], []),
    (["user", "assistant", "user"], [2]),
    (["assistant", "user", "user", "assistant"], [0, 2]),
    (["user", "tool", "assistant"], [1, 2]),
])
def test_turns_out_of_order_are_marked(spark, roles, wrong):
    rows = format_chats(spark.createDataFrame([(1, i, r, "x", "", "") for i, r in enumerate(roles)], SCHEMA)).collect()
    assert [r["place"] for r in rows if not r["in_order"]] == wrong


def test_empty_table(spark):
    assert chat_digests(format_chats(spark.createDataFrame([], SCHEMA))).count() == 0
