r"""Format conversations as training text, with a loss mask over what the assistant says.

Every turn becomes ``### Role: text</turn>`` and a line end. A text that itself holds such marks would
be read back as other turns, so each rendered turn makes a round trip: a deterministic parser reads
it, and if what it finds is not the turn that went in, each mark in the text gets a backslash before
it, and the result is tried again. Reading takes one backslash off every escaped mark, so texts that
hold escaped marks already come back as they were, too.

Turns are rendered on their own. Only reading back goes through whole conversations, one turn after
another in sorted partitions, so a conversation of any length needs the memory of one turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import free_name

MARKS = r"#{3,}|</turn>"
BARE = re.compile(r"(?<![\\#])###|(?<!\\)</turn>")
ADD = re.compile(rf"(\\*(?:{MARKS}))")
DROP = re.compile(rf"\\(\\*(?:{MARKS}))")
# The line end before the closing mark keeps a backslash at the end of the text away from it.
TURN = re.compile(r"### ((?:[^:\\]|\\.)*): (.*?)\n</turn>\n", re.DOTALL)
TRAINED_ROLE = "assistant"


def escape_role(role: str) -> str:
    return re.sub(r"([\\:])", r"\\\1", role)


def read_turns(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and where the text begins and ends, of each turn in formatted text. Anything
    between turns is an error."""
    at = 0
    while at < len(text):
        found = TURN.match(text, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        if BARE.search(found[2]):
            raise ValueError(f"a mark without a backslash in the turn at character {at}")
        yield re.sub(r"\\(.)", r"\1", found[1], flags=re.DOTALL), DROP.sub(r"\1", found[2]), found.start(2), found.end(2)
        at = found.end()


def render_turn(role: str, text: str) -> str:
    """Formatted turn that the parser reads back as exactly this role and text."""
    body = text
    while True:
        turn = f"### {escape_role(role)}: {body}\n</turn>\n"
        try:
            if [(r, t) for r, t, _, _ in read_turns(turn)] == [(role, text)]:
                return turn
        except ValueError:
            pass
        body = ADD.sub(r"\\\1", body)


def format_turns(turns: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """Add ``formatted``, ``loss_start`` and ``loss_end``: the rendered turn, and the part of it, in
    characters, that counts for the loss (empty but for the assistant's turns). A conversation's
    training text is its turns' ``formatted`` in order. A NULL role or text counts as empty."""
    names = [free_name(turns, n) for n in ("formatted", "loss_start", "loss_end")]

    def render(roles: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
            turn = render_turn(r or "", t or "")
            start = len(f"### {escape_role(r or '')}: ")
            out.append((turn, start, len(turn) - len("\n</turn>\n") if r == TRAINED_ROLE else start))
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)],
                                          ["a", "b", "c"])
    made = free_name(turns, "made")
    done = turns.withColumn(made, F.arrow_udf(render, "struct<a:string,b:bigint,c:bigint>")(role, text))
    return done.withColumns({n: F.col(made)[k] for n, k in zip(names, "abc", strict=True)}).drop(made)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse the formatted text of each conversation in ``formatted(conv_id, turn, formatted,
    loss_start, loss_end)`` and digest what it says.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text, line end per turn),
    ``loss_chars`` and ``loss_sha256`` (of the text under the loss mask, unescaped) and
    ``formatted_chars``. Turns with the same number follow each other by their text; NULL numbers come
    first; rows with a NULL ``conv_id`` are one conversation."""
    fields = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
              ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]

    def digest(batches):
        current, state = None, None

        def row():
            n, turns, chars, loss, size = state
            return pa.RecordBatch.from_pylist([dict(zip((f for f, _ in fields), (
                current[0], n, turns.hexdigest(), chars, loss.hexdigest(), size), strict=True))], schema=pa.schema(fields))
        for batch in batches:
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current != (conv,):
                    if current:
                        yield row()
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                masked = DROP.sub(r"\1", text[start:end])
                state[2] += len(masked)
                state[3].update(masked.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
        if current:
            yield row()
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select(F.col("conv_id").cast("long"), "formatted", "loss_start", "loss_end").mapInArrow(digest, schema))


def format_digest(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` and digest what the result reads back as."""
    return read_back(format_turns(turns.select("conv_id", "turn", "role", "text")))
