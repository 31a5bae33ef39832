"""Simple-8b packing of token ids into 64-bit words.

The top 4 bits of a word select how many ids share its lower 60 bits and how
wide each is. Selector 13 is the escape for one id too wide for the others.
Ids are packed in blocks of ``BLOCK``; the first word of each block is listed,
so any block can be decoded alone and a whole file in a few array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks in turn, and the number of each block's first word."""
    n_blocks = -(-len(ids) // BLOCK)
    held = np.zeros((n_blocks, BLOCK + 60), np.uint64)
    held[:, :BLOCK].flat[: len(ids)] = ids
    size = np.minimum(BLOCK, len(ids) - BLOCK * np.arange(n_blocks))
    bits = ((held.astype(np.float64).view(np.int64) >> 52) - 1022).clip(0).astype(np.uint8)
    most, span = {1: bits}, 1
    while span < 32:
        most[2 * span] = np.maximum(most[span], np.pad(most[span][:, span:], ((0, 0), (0, span))))
        span *= 2
    chosen = np.full((n_blocks, BLOCK), 13, np.uint8)
    for selector in range(12, -1, -1):
        count, width = COUNTS[selector], WIDTHS[selector]
        span = 1 << (int(count).bit_length() - 1)
        widest = np.maximum(most[span][:, :BLOCK], most[span][:, count - span : count - span + BLOCK])
        chosen[widest <= width] = selector
    at, live, steps = np.zeros(n_blocks, np.int64), np.arange(n_blocks), []
    while len(live):
        selector = chosen[live, at[live]]
        steps.append((live, at[live], selector))
        at[live] += COUNTS[selector]
        live = live[at[live] < size[live]]
    if not steps:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    block, first, selector = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(block * BLOCK + first)
    block, first, selector = block[order], first[order], selector[order]
    start, flat = block * held.shape[1] + first, held.reshape(-1)
    words = selector.astype(np.uint64) << np.uint64(60)
    for kind in np.unique(selector):
        rows = np.flatnonzero(selector == kind)
        slots = np.arange(COUNTS[kind])
        values = flat.take(start[rows, None] + slots)
        words[rows] |= np.bitwise_or.reduce(values << (slots * WIDTHS[kind]).astype(np.uint64), axis=1)
    return words, np.searchsorted(block, np.arange(n_blocks))


def unpack(words: np.ndarray, blocks: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given, ``n_ids`` of them."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    block = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
    before = np.cumsum(counts) - counts
    first = before - before[blocks][block] if len(words) else before
    held = np.zeros((len(blocks), BLOCK + 60), np.uint64)
    for kind in np.unique(selector):
        rows = np.flatnonzero(selector == kind)
        slots = np.arange(COUNTS[kind])
        values = words[rows, None] >> (slots * WIDTHS[kind]).astype(np.uint64)
        held[block[rows, None], first[rows, None] + slots] = values & np.uint64((1 << int(WIDTHS[kind])) - 1)
    return held[:, :BLOCK].reshape(-1)[:n_ids]
