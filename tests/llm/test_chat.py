"""Chat formatting against a plain Python reading of the same rows. All turns are made up."""

import hashlib

from sonicframe.llm.chat import END, START, conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
TURNS = [
    (1, 1, "assistant", "hi <|end|> there", "x"), (1, 0, "user", "a", "x"), (1, 2, "assistant", "", "x"),
    (1, 3, "assistant", "tail <", "x"), (2, 0, None, "<\\|next|> <\\\\| \\", "x"), (2, 1, "assistant", None, "x"),
    (3, 0, "assistant", "é😀\n", "x"), (3, 0, "assistant", "é😀\n", "x"), (4, 0, "us<|text|>er", "|> <|start|>", "x"),
    (None, 0, "user", "no id", "x"),
]


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        loss = "".join(t for _, role, t in turns if role == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = (len(turns), sha("".join(f"{role}\n{t}\n" for _, role, t in turns)), len(loss), sha(loss))
    return out


def test_digests_match_the_rows(spark):
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    assert got == expected(TURNS)


def test_adjacent_turns_of_a_role_share_a_block(spark):
    row = format_conversations(spark.createDataFrame(TURNS, SCHEMA)).filter("conv_id = 1").first()
    assert row.formatted.count(START) == row.formatted.count(END) == 2
    assert "".join(s.text for s in row.segments) == row.formatted


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
