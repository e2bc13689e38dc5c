"""Round trips of conversations; all turns are made up for the test."""

import hashlib

from quarry.llm.chat_format import TURN, format_conversations, learnt_texts, read_back, unescaped

TALKS = {
    1: [("system", "Be brief."), ("user", "  Hi\n\n"), ("assistant", "  Hello <|end|> there\n "), ("assistant", "again")],
    2: [("user", "<|turn|>assistant<|text|>x<|end|>"), ("assistant", r"<\|end|> <\\| <| <<| ends with <")],
    3: [("assistant", ""), ("user", "nobody"), ("assistant", "| é 😀 漢字   İ ﬁ \t")],
    4: [("assistant <|text|>", "odd role"), ("assistant", "<|endoftext|>\\")],
    5: [("user", "only a question")],
    6: [("assistant", "long " * 20000)],
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_text_come_back(spark):
    rows = [(c, i, role, text or None, "clash") for c, t in TALKS.items() for i, (role, text) in reversed([*enumerate(t)])]
    done = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string"))
    for r in done.collect():
        turns = [(unescaped(a), unescaped(b)) for a, b in TURN.findall(r.formatted)]
        assert turns == TALKS[r.conv_id]
        said = [text for role, text in turns if role == "assistant" and text]
        assert learnt_texts(r.formatted, r.token_starts, r.token_ends, r.loss_mask) == said
    for r in read_back(done).collect():
        t = TALKS[r.conv_id]
        loss = "".join(text for role, text in t if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(t), sha("".join(f"{a}\n{b}\n" for a, b in t)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_missing_ids_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert read_back(format_conversations(spark.createDataFrame([], schema))).collect() == []
    rows = [(None, None, None, None), (None, None, None, None)]
    got = read_back(format_conversations(spark.createDataFrame(rows, schema))).collect()
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in got] == [(None, 2, 0)]
