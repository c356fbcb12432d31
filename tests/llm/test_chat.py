import json

from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import chat

TEXT = st.lists(st.sampled_from(["<", "\\", "/", "turn", "</turn>\n", '<turn "user">\n', "é", "\n", '"', ">"]), max_size=12).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", 'a"<turn\n']), TEXT), max_size=5))
def test_every_text_reads_back(turns):
    formatted, spans = chat.render(turns)
    assert [(t["role"], t["text"]) for t in chat.parse(formatted)] == turns
    assert [chat.unescape(formatted[s["start"] : s["end"]]) for s in spans] == [t for r, t in turns if r == "assistant"]


def test_layouts_give_the_same_turns(spark):
    # Made-up chat turns.
    same = [
        {"prompt": "Hi", "completion": "Hello"},
        {"instruction": "Hi", "output": "Hello"},
        {"messages": [{"role": "user", "content": "Hi"}, {"content": "Hello", "role": "assistant"}]},
        {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]},
    ]
    other = [{"question": "Hi"}, {"messages": []}, {"instruction": "Hi", "input": None, "output": "x"}]
    raw = [json.dumps(r) for r in same + other] + [None, "", "[1]", "{broken"]
    rows = chat.format_records(spark.createDataFrame([(i, r, 1) for i, r in enumerate(raw)], "conv_id long, record string, turns int")).collect()
    assert len({r.formatted for r in rows[:4]}) == 1 and len({r.fingerprint for r in rows[:4]}) == 4
    assert [r.layout for r in rows] == ["completion", "instruction", "messages", "exchange", None, "messages", "instruction"] + [None] * 4
    assert rows[4].fingerprint and rows[4].formatted is None and rows[5].formatted == ""


def test_summary_reads_the_output(spark):
    records = [(1, json.dumps({"prompt": "a</turn>", "completion": "é<turn"})), (2, None)]
    found = chat.summarise(chat.format_records(spark.createDataFrame(records, "conv_id long, record string"))).collect()
    assert (found[0].n_turns, found[0].loss_chars) == (2, 6) and found[1].formatted_chars is None
    empty = spark.createDataFrame([], "conv_id long, record string")
    assert chat.summarise(chat.format_records(empty)).count() == 0
