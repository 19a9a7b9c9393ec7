"""Chats rebuilt from made-up event logs, rendered, and read back."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from volsmith.llm import chat

SCHEMA = "conv_id long, turn long, message string, seq long, kind string, role string, text string, part int"


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", r"<\/s> <\\/s> <|x|> [\INST]", "<<s></s", r"<\\\|", "a\\", "<|" * 3])
def test_escaped_texts_hold_no_control_and_come_back(text):
    escaped = chat.escape(text)
    assert not any(c in escaped for c in chat.CONTROLS) and chat.unescape(escaped) == text


def log_of(conversations: dict[int, list[tuple[str, str]]], pick: random.Random) -> list[tuple]:
    """Deltas in any order, with drafts that a later event replaces."""
    rows = []
    for conv_id, turns in conversations.items():
        for turn, (role, text) in enumerate(turns):
            seq = 0
            for kind in pick.choices(["edit", "regenerate"], k=pick.randrange(3)):
                rows.append((conv_id, turn, "m", seq, "delta", role, "an abandoned draft </s>"))
                rows.append((conv_id, turn, "m", seq + 1, kind, None, text[:1]))
                seq += 2
            cuts = sorted(pick.randrange(len(text) + 1) for _ in range(3))
            for a, b in zip([min(1, len(text)) if seq else 0, *(max(c, 1) if seq else c for c in cuts)], [*(max(c, 1) if seq else c for c in cuts), len(text)], strict=True):
                rows.append((conv_id, turn, "m", seq, None if a else "delta", role if a == 0 else None, text[a:b] or None))
                seq += 1
    pick.shuffle(rows)
    return [(*row, 9) for row in rows]


@pytest.mark.parametrize("part", [1 << 16, 50])
def test_conversations_come_back_from_their_rendered_parts(spark, monkeypatch, part):
    """One conversation holds a third of all turns and is spread over parts."""
    monkeypatch.setattr(chat, "PART", part)
    pick = random.Random(1)
    say = lambda: "".join(pick.choice(["</s>", "[INST]", "<|", "|>", "\\", "ok ", "é\n", "🙂"]) for _ in range(pick.randrange(12)))
    conversations = {i: [(pick.choice(["user", "assistant", "odd|>role", ""]), say()) for _ in range(pick.randrange(1, 8))] for i in range(-1, 60)}
    conversations[7] = [(pick.choice(["user", "assistant"]), say()) for _ in range(120)]
    parts = chat.format_conversations(spark.createDataFrame(log_of(conversations, pick), SCHEMA))
    rendered = parts.orderBy("conv_id", "part").collect()
    back: dict[int, list] = {}
    for row in rendered:
        back.setdefault(row["conv_id"], []).extend(chat.read_turns(row["formatted"]))
        assert row["turns"] == len(chat.read_turns(row["formatted"]))
    assert back == conversations
    assert (len(rendered) > len(conversations)) == (part == 50)
    for row in chat.digest_conversations(parts).collect():
        turns = conversations[row["conv_id"]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(learned))
        assert row["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row["loss_sha256"] == sha256(learned.encode()).hexdigest()
        assert row["formatted_chars"] == sum(len(r["formatted"]) for r in rendered if r["conv_id"] == row["conv_id"])


def test_odd_logs(spark):
    """Rows without ids, roles, texts or order, repeated events, and an empty log."""
    rows = [(None, None, None, None, None, None, None, 1), (3, 1, None, 1, "delta", "user", "twice ", 1), (3, 1, None, 1, "delta", "user", "twice ", 1), (3, None, None, 1, "edit", "system", "first", 1)]
    log = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: r["formatted"] for r in chat.format_conversations(log).collect()}
    assert got == {None: "<||>\n</s>\n", 3: "<|system|>\nfirst</s>\n<|user|>\ntwice twice </s>\n"}
    assert chat.digest_conversations(chat.format_conversations(log.limit(0))).count() == 0
