"""Simple-8b coding of integer sequences: as many equal-width values per 64-bit word as fit.

The top four bits of a word select how many values it holds; the other 60 bits hold them. A
value of more than 60 bits is escaped: it fills the word after an escape selector. Values are
coded in blocks of ``BLOCK``; with the offset of every block's first word, any range of blocks
decodes alone, and all words of a range decode together in array operations.
"""

from __future__ import annotations

import numpy as np

#: Values per word by selector 0 to 13, each 60 // count bits wide; selector 15 is the escape.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15
BLOCK = 120


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and block offsets (index of each block's first word, and the total at the end)."""
    size = len(values)
    blocks = -(-size // BLOCK)
    padded = np.zeros(blocks * BLOCK + COUNTS[0], np.uint32 if values.dtype.itemsize <= 4 else np.uint64)
    padded[:size] = values
    choice = _densest_selectors(padded, blocks * BLOCK)
    counts = np.array([*COUNTS, 0, 1])[choice]

    # Every block emits its next word at the same time, so the passes are bounded by BLOCK.
    at = np.arange(blocks) * BLOCK
    end = np.minimum(at + BLOCK, size)
    grid = np.full((blocks, BLOCK), -1)
    live = np.arange(blocks)
    for step in range(BLOCK):
        here = at[live]
        grid[live, step] = here
        at[live] = here = here + counts[here]
        live = live[here < end[live]]
        if not len(live):
            break
    used = grid >= 0
    starts = grid[used]

    # A word at a block's end may run on: it then repeats the next block's first values.
    picked = choice[starts]
    lengths = np.where(picked == ESCAPE, 2, 1)
    place = np.cumsum(lengths) - lengths
    words = np.zeros(int(lengths.sum()), np.uint64)
    for selector, count in enumerate(COUNTS):
        chosen = np.flatnonzero(picked == selector)
        if len(chosen):
            first = starts[chosen]
            word = np.full(len(chosen), selector << 60, np.uint64)
            for i in range(count):
                word |= padded[first + i].astype(np.uint64) << np.uint64(i * (60 // count))
            words[place[chosen]] = word
    escaped = np.flatnonzero(picked == ESCAPE)
    words[place[escaped]] = ESCAPE << 60
    words[place[escaped] + 1] = padded[starts[escaped]]
    ends = np.cumsum(used.sum(axis=1))
    return words, np.concatenate([[0], np.concatenate([[0], np.cumsum(lengths)])[ends]]).astype(np.int64)


def _densest_selectors(padded: np.ndarray, size: int) -> np.ndarray:
    """For each position, the selector that packs the most values from there on."""
    choice = np.full(size, ESCAPE, np.uint8)
    joined, width = padded.copy(), 1  # joined[i]: bitwise or of ``width`` values from i on
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = COUNTS[selector]
        while width < count:
            step = min(width, count - width)
            joined[: len(joined) - step] |= joined[step:].copy()
            width += step
        fits = joined[:size] >> (60 // count) == 0 if 60 // count < 8 * joined.itemsize else np.ones(size, bool)
        if not fits.any():
            break
        choice[fits] = selector
    return choice


def decode(words: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` values behind ``words``, whose blocks start at ``offsets``."""
    if not size:
        return np.zeros(0, np.uint64)
    raw = np.zeros(len(words), bool)  # words that hold an escaped value whole
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    for i in np.flatnonzero(selectors == ESCAPE):
        if not raw[i]:
            raw[i + 1] = True
    heads = np.flatnonzero(~raw)
    picked = selectors[heads]
    counts = np.array([*COUNTS, 0, 1])[picked]
    block_of = np.searchsorted(offsets, heads, side="right") - 1
    before = np.cumsum(counts) - counts
    first = before[np.searchsorted(heads, offsets[:-1])]
    starts = block_of * BLOCK + before - first[block_of]
    values = np.zeros(len(offsets) * BLOCK + COUNTS[0], np.uint64)
    for selector, count in enumerate(COUNTS):
        chosen = np.flatnonzero(picked == selector)
        if len(chosen):
            width = 60 // count
            mask = np.uint64((1 << width) - 1)
            word, first_at = words[heads[chosen]], starts[chosen]
            for i in range(count):
                values[first_at + i] = (word >> np.uint64(i * width)) & mask
    escaped = np.flatnonzero(picked == ESCAPE)
    values[starts[escaped]] = words[heads[escaped] + 1]
    return values[:size]
