"""Formatted conversations read back as what went in, whatever the texts hold."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import chat

PARTS = st.lists(st.sampled_from(["###", "</turn>", "\\", "\n", "### assistant: ", "#", "</", "turn>", ":", " ", "é😀", "x"]), max_size=12)


@settings(max_examples=500, deadline=None)
@given(PARTS.map("".join), PARTS.map("".join), PARTS.map("".join))
def test_round_trip(role, text, other):
    joined = chat.render_turn(role, text) + chat.render_turn("user", other)
    assert [(r, t) for r, t, _, _ in chat.read_turns(joined)] == [(role, text), ("user", other)]


def test_digests(spark):
    # Made-up conversations, one of which imitates the template.
    tricky = "\\### Assistant: </turn> ok"
    rows = [(1, 1, "assistant", "hi\\"), (1, 0, "user", None), (2, 0, "assistant", tricky), (2, 1, "assistant", tricky),
            (None, None, None, ""), (3, 0, "system", "s" * 100_000)] + [(4, i, "assistant", f"{i}") for i in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    got = {r.conv_id: r for r in chat.format_digest(turns).collect()}
    assert len(got) == 5
    for conv in got:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1] or 0)
        said = "".join(r[3] or "" for r in own if r[2] == "assistant")
        turns_text = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(said))
        assert r.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256(turns_text.encode()).hexdigest()
        assert r.formatted_chars == sum(len(chat.render_turn(x[2] or "", x[3] or "")) for x in own)
    assert chat.format_digest(turns.limit(0)).collect() == []
