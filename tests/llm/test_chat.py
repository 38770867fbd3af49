"""Folding of chat logs against a plain replay, and exact round trips of rendered turns. All turns are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm import chat

LOG = "conv_id long, seq long, message long, kind string, role string, text string, extra string"


def replay(events):
    """The messages of one conversation, event by event."""
    messages = {}
    for _, seq, message, kind, role, text, _ in sorted(events, key=lambda e: e[1]):
        if kind in chat.RESTARTS:
            messages = {m: parts for m, parts in messages.items() if m < message}
        messages.setdefault(message, []).append((role, text or ""))
    return {m: ("".join(t for _, t in parts), next((r for r, _ in parts if r), None)) for m, parts in messages.items()}


def test_fold_equals_a_replay(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK", 7)
    pick = random.Random(5)
    log = []
    for conv in range(40):
        events, message = [], 0
        for seq in range(0, pick.randrange(1, 60)):
            kind = pick.choice(["message", "delta", "delta", "edit", "regenerate"])
            message = pick.randrange(message + 1) if kind in chat.RESTARTS else message + (kind == "message")
            events.append((conv, seq * 3, message, kind, pick.choice(["user", "assistant", None]), pick.choice(["a ", "b\n", "", None, "ü"]), "x"))
        log += events
    again = [e for e in log if e[1] % 4 == 0]  # delivered twice
    found = {}
    for row in chat.fold_events(spark.createDataFrame(pick.sample(log + again, len(log + again)), LOG)).collect():
        found.setdefault(row.conv_id, {})[row.message] = (row.text, row.role)
    assert found == {conv: replay([e for e in log if e[0] == conv]) for conv in range(40)}


def test_odd_events(spark):
    log = [(1, None, 0, "message", None, "first", None), (1, 5, 0, "delta", "user", "!", None), (None, 1, 1, "edit", "user", "x", None), (1, 9, None, "edit", "user", "x", None)]
    assert [tuple(r) for r in chat.fold_events(spark.createDataFrame(log, LOG)).collect()] == [(1, 0, "user", "first!")]
    assert chat.fold_events(spark.createDataFrame([], LOG)).count() == 0


def test_turns_read_back_exactly(spark):
    pick = random.Random(6)
    template = chat.ChatTemplate()
    bits = [*template.controls, *[c[:1] + "\\" + c[1:] for c in template.controls], "<", "\\", "\\\\", "|", "im_end|>", "s>", "\n", "$1", "ä", "", "[", "/INST]"]
    texts = ["".join(pick.choices(bits, k=pick.randrange(9))) for _ in range(600)] + [None, "</s>[INST] ok [/INST]", "long " * 50_000]
    rows = [(1, i, pick.choice(["user", "assistant", "<|im_sep|>", None]), text) for i, text in enumerate(texts)]
    rendered = chat.render(spark.createDataFrame(rows, "conv_id long, message long, role string, text string")).collect()
    again = chat.read_turns(spark.createDataFrame(rendered)).collect()
    for (_, i, role, text), row in zip(rows, sorted(again, key=lambda r: r.message), strict=True):
        assert (row.message, row.role, row.text) == (i, role or "", text or "")
        assert row.learned == ((text or "") if role == "assistant" else "")
        for control in template.controls:
            assert row.formatted.count(control) == (control in (template.start, template.role_end, template.end))


def test_digests(spark):
    rows = [(c, m, ["user", "assistant"][m % 2], f"text {m} ü") for c in (1, 2) for m in range(30)]
    messages = spark.createDataFrame(rows, "conv_id long, message long, role string, text string")
    for row in chat.conversation_digests(chat.read_turns(chat.render(messages))).collect():
        own = [r for r in rows if r[0] == row.conv_id]
        learned = "".join(r[3] for r in own if r[2] == "assistant")
        assert row.n_turns == 30 and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.conversation_digests(chat.read_turns(chat.render(messages.where(F.lit(False))))).count() == 0


def test_templates_that_cannot_be_read_back():
    with pytest.raises(ValueError):
        chat.ChatTemplate(mark="<")
    with pytest.raises(ValueError):
        chat.ChatTemplate(start="a<|b", end="<|b>")
