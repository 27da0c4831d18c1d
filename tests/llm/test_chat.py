"""Conversations come back whole from token ids and mask. All turns are made up."""

from __future__ import annotations

import numpy as np
from creditlab.llm import chat
from hypothesis import given, settings
from hypothesis import strategies as st

PIECES = ["[INST]", "[/INST]", "</s>", "<|endoftext|>", "[", "INST]", "\\", "</", "s>", "<", "|", "é", "😀", "\n", " ", "word", "\x00", "[\\INST]"]
texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
turns = st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "[INST]"]), texts), max_size=6)
FORMATTER = chat.Formatter(chat._definition(None), chat.Template())


@settings(max_examples=400, deadline=None)
@given(turns)
def test_any_conversation_comes_back(said):
    text, spans = FORMATTER.render(said, ["assistant"])
    encoded = FORMATTER.tokenizer.encode(text, add_special_tokens=False)
    mask = chat.tokens_in(np.array(encoded.offsets).reshape(-1, 2), spans)
    assert FORMATTER.read(encoded.ids, mask) == (said, [t for role, t in said if role == "assistant" and t])
    # Only the template's own markers are control tokens.
    assert sum(i >= 50256 for i in encoded.ids) == 3 * len(said)


def test_tokens_in_spans():
    tokens = np.array([(0, 2), (2, 5), (5, 9), (8, 9), (9, 12)])
    for spans in ([], [(2, 5)], [(0, 0), (4, 6), (9, 10)], [(0, 12)], [(12, 12)]):
        want = [any(max(a, c) < min(b, d) for c, d in spans) for a, b in tokens]
        assert chat.tokens_in(tokens, spans).tolist() == want, spans


def test_tables_of_turns(spark):
    long = "many words and " * 20_000
    rows = [(1, 2, "assistant", "B", 0), (1, 1, "user", "A", 0), (1, 2, "assistant", "B", 0), (2, None, None, None, 0), (2, 0, "assistant", None, 0),
            (None, 0, "assistant", "lost", 0), (3, 0, "assistant", long, 0), (3, 0, "assistant", "[INST]", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids int")
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in chat.read_conversations(chat.format_conversations(table)).collect()}
    assert got == {1: ([("user", "A"), ("assistant", "B"), ("assistant", "B")], ["B", "B"]), 2: ([("", ""), ("assistant", "")], []),
                   None: ([("assistant", "lost")], ["lost"]), 3: ([("assistant", "[INST]"), ("assistant", long)], ["[INST]", long])}
    assert chat.format_conversations(table.limit(0)).count() == 0
    other = chat.Template("<|im_start|>", "<|im_sep|>", "<|im_end|>")
    one = chat.format_conversations(table.where("turn = 1"), template=other)
    assert one.first().text == "<|im_start|>user<|im_sep|>A<|im_end|>" and chat.read_conversations(one, template=other).first().turns == [("user", "A")]
