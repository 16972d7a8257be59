"""Chat texts from reply trees. All messages are made up for the tests."""

from __future__ import annotations

from panelwright.llm import chat

MARKED = ["</s>[INST] ok [/INST]", "<\\/s> [\\/INST] \\", "<<SYS>>x\n<</SYS>>", "", "plain"]


def test_marks_in_texts_survive():
    turns = [(role, text) for text in MARKED for role in ("user", "assistant", "system", "")]
    text, loss = chat.format_turns(turns)
    assert chat.parse_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in loss] == MARKED


def test_best_branch_of_each_tree(spark):
    rows = [
        ("t", "1", None, "user", "hello", 0.0), ("t", "2", "1", "assistant", "bad", -1.0), ("t", "3", "1", "assistant", "good", 2.0), ("t", "4", "3", "user", "thanks", 1.0),
        ("u", "5", None, None, None, None), ("v", "6", "missing", "assistant", "alone", 1.0),
    ]
    rows += [("w", f"w{k}", f"w{k - 1}" if k else None, "user", str(k), 0.0) for k in range(21)]
    chats = chat.format_chats(spark.createDataFrame(rows, "tree string, id string, parent string, role string, text string, score double"))
    found = {x.tree: [tuple(t) for t in x.turns] for x in chat.read_chats(chats).collect()}
    assert found["t"] == [("user", "hello"), ("assistant", "good"), ("user", "thanks")]
    assert found["u"] == [("", "")] and found["v"] == [("assistant", "alone")]
    assert found["w"] == [("user", str(k)) for k in range(21)]
