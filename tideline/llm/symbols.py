"""Word boundaries and hashes of many texts at once, as numpy arrays.

Texts lie one after the other in a byte array; ``offsets`` has the start of each
and the end of the last. A hash of any stretch is the difference of two prefix
sums, so that no text is cut into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many bytes; a longer one comes alone.
SLICE_BYTES = 1 << 21

#: And at most so many texts, so that two bytes can number them.
MOST_TEXTS = 1 << 16

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of letters and digits, and of every character beyond ASCII.
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
LETTER[0x80:] = True

#: Each byte, with capital letters A to Z made small.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def slices(texts: pa.Array, size: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of consecutive groups of ``texts``, of up to ``size`` bytes unless one text is longer."""
    size = size or SLICE_BYTES
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, first + MOST_TEXTS)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each text's first word (one more at the end).

    ``solid`` marks the bytes that words are made of.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = solid[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any bits of them may be used."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < size:
        size = max(size, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def stretch_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``symbols[start:end]``."""
    up, down = _powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[: len(symbols)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` symbols, one for each start."""
    starts = np.arange(max(0, len(symbols) - length + 1))
    return stretch_hashes(symbols, starts, starts + length)


def task_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each value of column ``task``, by which ``batches`` are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        task = batch["task"].to_numpy()
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
        for first, last in zip(cuts, cuts[1:]):
            if held and last > first and held[0]["task"][0].as_py() != task[first]:
                yield pa.concat_batches(held)
                held = []
            if last > first:
                held.append(batch.slice(first, last - first))
    if held:
        yield pa.concat_batches(held)
