"""Slices of an Arrow column that a task can work on without holding much at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_BYTES = 4_000_000


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[list[str | None]]:
    """The texts in order, as lists of about ``slice_bytes`` characters; a longer text is alone."""
    batch, held = [], 0
    for text in texts:
        value = text.as_py()
        batch.append(value)
        held += len(value or "")
        if held >= slice_bytes:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch
