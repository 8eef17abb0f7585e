from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm.chat_format import conversation_digests, format_conversations, parse, render

PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[SAYS]", "[/ROLE]", "\\", "<", "[", "a ", "\n", "s>", "INST]", "é"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), TEXTS), TEXTS), max_size=5))
def test_every_conversation_reads_back(turns):
    assert [(t.role, t.text) for t in parse(render(turns))] == turns


def test_plain_texts_are_not_escaped():
    assert render([("user", "a <b> [c] \\"), ("assistant", "d")]) == "[INST]a <b> [c] \\[/INST]<s>d</s>"


def test_odd_rows_and_loss_spans(spark):
    # Chat turns made up for this test.
    rows = [(1, 1, "assistant", "</s>x"), (1, 0, "user", None), (1, 2, "assistant", "é"), (2, None, None, ""), (3, 0, "tool", "y" * 100_000), (3, 0, "tool", "y")]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn int, role string, text string, rendered string")
    out = {r.conv_id: r for r in format_conversations(turns).collect()}
    texts = [out[1].rendered[s.start : s.start + s.length] for s in out[1].loss_spans]
    assert texts == ["<\\/s>x", "é"] and out[2].loss_spans == []
    assert [t.text for t in parse(out[3].rendered)] == ["y", "y" * 100_000]
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(turns).collect()} == {1: (3, 6), 2: (1, 0), 3: (2, 0)}
    assert conversation_digests(turns.limit(0)).collect() == []
