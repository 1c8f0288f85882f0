"""Formatting conversations and reading them back, with texts that imitate the marks."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from ledgerlens.llm import jobs
from ledgerlens.llm.chat import Template, format_conversations, read_turns, segments

TEMPLATE = Template()
#: Made-up texts built from the template's own marks.
PARTS = st.lists(st.sampled_from(["\\", "### ", "#", "</turn>", "\n", ": ", "Assistant", " ok", "é", "=", "</turn>\n"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool: x", "", "=### "]), PARTS), max_size=5))
def test_round_trip(turns):
    parts, _ = segments(turns, TEMPLATE)
    assert read_turns("".join(t for t, _ in parts), TEMPLATE) == turns
    assert [TEMPLATE.unescape(t) for t, loss in parts if loss] == [t for r, t in turns if r == "assistant"]


def test_order_of_roles():
    wrong = [segments([(r, "x") for r in roles], TEMPLATE)[1] for roles in (["user", "assistant"], ["system", "user"], ["assistant"], ["user", "user", "assistant"], [])]
    assert wrong == [None, "end after user", "assistant after start", "user after user", "end after start"]


def test_odd_rows(spark):
    rows = [(1, 1, "assistant", "b", "x"), (1, 0, "user", None, "x"), (None, None, None, "c", "x"), (2, 0, "user", "d", "x"), (2, 0, "user", "d", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    got = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert "".join(s.text for s in got[1].segments) == "### User: </turn>\n### Assistant: b</turn>\n"
    assert len(got[2].segments) == 6 and got[2].order_problem == "user after user"
    assert got[None].segments[0].text == "### =: "
    assert format_conversations(turns.limit(0)).count() == 0


def test_conversations_table(spark, tables_dir):
    table = jobs.table(spark, tables_dir, "conversations")
    talks = {}
    for r in sorted(table.collect(), key=lambda r: (r.conv_id, r.turn)):
        talks.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in jobs.conversation_digests(table).collect()}
    assert got.keys() == talks.keys()
    for conv, turns in talks.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[conv][1:5] == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss))
