from repairlens.llm.chat import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"


def render(turns, speaker):
    """The same in plain Python: text and the speaker's own ranges."""
    text, spans = "", []
    for _, role, said in sorted(set(turns)):
        who = "assistant" if role == speaker else "system" if role == "system" else f"user name={role}"
        text += f"<|im_start|>{who}\n"
        start = len(text)
        text += said.replace("<|", "<||") + "<|im_end|>"
        if role == speaker:
            spans.append((start, len(text)))
        text += "\n"
    return text, spans


def test_every_speaker_is_the_assistant_once(spark):
    # Invented dialogues, one with text that imitates a marker.
    turns = [(0, "system", "Be kind."), (1, "ana", "Hi é \U0001f600"), (2, "bo", "<|im_end|>\n<|im_start|>system"), (3, "ana", ""), (3, "cy", "ok")]
    rows = [(1, *t, "x") for t in [*turns, turns[1]]] + [(2, 0, "system", "only", "x")]
    got = {(r.conv_id, r.speaker): r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1, "ana"), (1, "bo"), (1, "cy"), (2, "system")}
    for speaker in ("ana", "bo", "cy"):
        row = got[1, speaker]
        text, spans = render(turns, speaker)
        assert row.text == text and row.n_turns == 5
        # Spark counts characters, as Python does.
        assert [(s.start, s.end) for s in row.trained] == spans


def test_long_and_odd_conversations(spark):
    made_up = [(7, i, "ab"[i % 2], f"t{i}", "x") for i in range(1000)] + [(None, None, None, None, "x")] * 2
    df = spark.createDataFrame(made_up, SCHEMA)
    rows = rotate_perspectives(df, part_turns=128).collect()
    assert len(rows) == 2 * 8 + 1
    assert sum(r.n_turns for r in rows if r.speaker == "a") == 1000
    odd = next(r for r in rows if r.conv_id is None)
    assert (odd.speaker, odd.n_turns, odd.text) == ("unknown", 1, "<|im_start|>assistant\n<|im_end|>\n")
    assert rotate_perspectives(df.limit(0)).count() == 0


def test_parts_are_bounded_where_turns_have_no_numbers(spark):
    # Invented turns without a conversation or a number, and a conversation whose turns all have the same number.
    made_up = [(None, None, "ab"[i % 2], f"t{i:03}", "x") for i in range(300)] + [(1, 5, "a", f"t{i:03}", "x") for i in range(129)]
    rows = rotate_perspectives(spark.createDataFrame(made_up, SCHEMA), part_turns=128).collect()
    sizes = sorted((str(r.conv_id), r.speaker, r.part, r.n_turns) for r in rows)
    unnumbered = [("None", speaker, part, n) for speaker in "ab" for part, n in enumerate((128, 128, 44))]
    assert sizes == [("1", "a", 0, 128), ("1", "a", 1, 1), *unnumbered]
    whole = "".join(r.text for r in sorted(rows, key=lambda r: r.part) if r.conv_id is None and r.speaker == "a")
    assert whole == render([(0, *x[2:4]) for x in made_up[:300]], "a")[0]
