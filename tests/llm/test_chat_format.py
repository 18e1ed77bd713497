"""Snapshots of made-up conversations collapse into the longest."""

from stayframe.llm.chat_format import maximal_chats


def test_snapshots_collapse(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes?"), (3, 0, "user", "hi"), (3, 1, "bot", "yes?")]
    rows += [(3, 1, "bot", "yes?"), (4, 0, "user", "hi"), (4, 1, "bot", None)]
    schema = "conv_id long, turn int, role string, text string"
    found = {r["conv_id"]: (r["n_turns"], r["text"]) for r in maximal_chats(spark.createDataFrame(rows, schema)).collect()}
    assert found == {2: (2, "<|user|>\nhi\n<|bot|>\nyes?\n"), 4: (2, "<|user|>\nhi\n<|bot|>\n\n")}
    assert maximal_chats(spark.createDataFrame([], schema)).count() == 0


def test_long_conversations_come_in_parts_and_turns_without_one_stay_apart(spark):
    said = [(turn, "user" if turn % 2 else "bot", f"made-up line {turn}") for turn in range(2500)]
    rows = [(1, *turn) for turn in said[:1700]] + [(2, *turn) for turn in said] + [(3, *turn) for turn in said[1:4]]
    rows += [(None, 0, "user", "a stray line"), (None, 1, "user", "another"), (None, 5, "bot", "made-up line 0")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    found = {(r["conv_id"], r["part"], r["n_turns"], r["text"]) for r in maximal_chats(frame).collect()}
    render = lambda turns: "".join(f"<|{role}|>\n{text}\n" for _, role, text in turns)
    expected = {(2, k, 2500, render(said[1000 * k : 1000 * k + 1000])) for k in range(3)} | {(3, 0, 3, render(said[1:4]))}
    assert found == expected | {(None, 0, 1, "<|user|>\na stray line\n"), (None, 0, 1, "<|user|>\nanother\n")}
