import hashlib

from tidewater.llm.chat import format_chats, format_report, loss_text, read_turns

# Made-up chat turns, with marks of the template and escapes inside.
CHATS = {
    1: [("system", "a|b\\"), ("user", "<|end|>\n<|start assistant|>"), ("user", "<"), ("assistant", "\\|<|next|>"),
        ("assistant", ""), ("assistant", "é🙂\n"), ("user", "x")],
    2: [("assistant", "\\\\||>")],
    3: [(None, "no role"), ("", "empty role"), ("a|> \\b", "odd role"), ("user", None)],
}


def table(spark, chats):
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")


def test_texts_come_back(spark):
    rows = format_chats(table(spark, CHATS)).select("*", read_turns().alias("back"), loss_text().alias("loss")).collect()
    assert len(rows) == 3
    for row in rows:
        turns = [(r, t or "") for r, t in CHATS[row.conv_id]]
        assert [tuple(t) for t in row.back] == turns
        assert row.loss == "".join(t for r, t in turns if r == "assistant")
        assert len(row.loss_spans) == sum(r == "assistant" for r, _ in turns)
    first = next(r.formatted for r in rows if r.conv_id == 1)
    assert first.count("<|start") == 4 and first.count("<|end|>\n") == 4  # neighbours of one role share a block


def test_report_digests(spark):
    row = format_report(table(spark, {1: CHATS[1]})).first()
    said = "".join(f"{r}\n{t}\n" for r, t in CHATS[1])
    assert row.n_turns == 7 and row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    loss = "".join(t for r, t in CHATS[1] if r == "assistant")
    assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_null_turns_repeats_and_no_rows(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 2, "user", "c"), (None, 1, None, None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as turns")
    got = {r.conv_id: [t.text for t in r.back] for r in format_chats(chats).select("conv_id", read_turns().alias("back")).collect()}
    assert got == {1: ["a", "c", "c"], None: [""]}
    assert format_report(chats.limit(0)).count() == 0
