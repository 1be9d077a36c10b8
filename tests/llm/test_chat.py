from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import chat

SCHEMA = "conv_id bigint, seq bigint, message bigint, role string, kind string, text string, parts string, turns string"


def _events(spark, events):
    return spark.createDataFrame([(*e, "p", "t") for e in events], SCHEMA)


def _read(spark, events):
    segments = chat.render(chat.fold_events(_events(spark, events)))
    rows = segments.select("conv_id", chat.formatted("segments").alias("f"), chat.learnt_text("segments").alias("learnt"))
    rows = rows.select("conv_id", "f", "learnt", chat.read_back("f").alias("turns")).collect()
    return {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learnt"]) for r in rows}


def test_deltas_edits_and_regenerations(spark):
    # Made-up turns.
    events = [
        (1, 1, 1, "user", "delta", "Hel"),
        (1, 2, 1, "user", "delta", "lo"),
        (1, 3, 2, "assistant", "delta", "draft"),
        (1, 4, 2, "assistant", "regenerate", None),
        (1, 5, 2, "assistant", "delta", "Good "),
        (1, 6, 2, "assistant", "delta", "day"),
        (1, 7, 1, "user", "edit", "Hi"),
        (1, 8, 1, None, "delta", "!"),
        (2, 1, 1, "assistant", "delta", None),
        (3, 1, 1, None, "delta", "no role"),
    ]
    for order in (events, events[::-1]):
        assert _read(spark, order) == {
            1: ([("user", "Hi!"), ("assistant", "Good day")], "Good day"),
            2: ([("assistant", "")], ""),
            3: ([("", "no role")], ""),
        }
    assert _read(spark, []) == {}


marks = st.text(st.sampled_from(["<", "|", "\\", ">", "a", "\n", "$"]), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(marks, st.sampled_from([chat.START, chat.END, chat.MESSAGE, "<", "|end|>", "\\<|", "<\\"])), min_size=60, max_size=120))
def test_texts_that_look_like_marks_come_back(spark, texts):
    events = [(i // 5, i, i, "assistant" if i % 2 else "user", "delta", t) for i, t in enumerate(texts)]
    read = _read(spark, events)
    for conversation, (turns, learnt) in read.items():
        own = [e for e in events if e[0] == conversation]
        assert turns == [(e[3], e[5]) for e in own]
        assert learnt == "".join(e[5] for e in own if e[3] == "assistant")
