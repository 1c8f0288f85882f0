"""A run-length index of short texts: which of their long substrings occur in an earlier one.

The texts' Burrows-Wheeler transform is kept as runs of equal bytes. Repetitive
texts have few runs, and a step from a suffix to the next longer one needs only
the run it is in. Suffixes that share their first ``length`` bytes are
neighbours in the index; for each such range the smallest owner is sampled at
its end. Streaming a text backwards through the index then tells at every byte
whether the match is long enough and who had it first.
"""

from __future__ import annotations

import numpy as np

_END = 256


def _ranked(texts: np.ndarray, room: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in sorted order, and for each whether its first ``length`` bytes differ from those before.

    ``room``: bytes from each place to its text's end. Suffixes of equal content
    keep the order of their texts.
    """
    letters = np.where(texts == _END, 0, texts + 1)
    depth, rank = 7, letters.copy()  # seven letters of nine bits make one number
    for i in range(1, depth):
        after = np.zeros(len(texts), np.int64)
        after[:-i] = letters[i:]
        rank = rank << 9 | np.where(room >= i, after, 0)
    _, rank = np.unique(rank, return_inverse=True)
    known = (rank, depth)
    while depth <= room.max():
        after = np.zeros(len(texts), np.int64)
        after[:-depth] = rank[depth:] + 1
        _, rank = np.unique(rank * np.int64(len(texts) + 2) + np.where(room >= depth, after, 0), return_inverse=True)
        depth *= 2
        if depth <= length:
            known = (rank, depth)
    order = np.argsort(rank, kind="stable")
    # The first ``length`` bytes are covered by steps of the depth known, the last one reaching back.
    part, depth = known
    new = room[order] < length
    new[1:] |= new[:-1]
    new[0] = True
    for step in [*range(0, length - depth, depth), length - depth]:
        piece = part[np.minimum(order + step, len(part) - 1)]
        new[1:] |= piece[1:] != piece[:-1]
    return order, new


def found_earlier(texts: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, at which starts its next ``length`` bytes also occur in a text of a smaller owner."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    whole = np.full(int(ends[-1]) + 1, _END, np.int64)
    inside = np.ones(len(whole), bool)
    inside[ends] = False
    whole[inside] = np.frombuffer(b"".join(texts), np.uint8)
    order, new = _ranked(whole, np.repeat(ends, sizes + 1) - np.arange(len(whole)), length)
    rank = np.empty(len(whole), np.int64)
    rank[order] = np.arange(len(whole))
    last = whole[order - 1]  # the transform: the byte before each suffix
    change = np.concatenate([[True], last[1:] != last[:-1]])
    heads, run_of = np.flatnonzero(change), np.cumsum(change) - 1
    byte, run_size = last[heads], np.diff(np.append(heads, len(last)))
    by_byte = np.lexsort((heads, byte))
    by_byte = by_byte[np.argsort(np.where(byte[by_byte] == _END, -1, byte[by_byte]), kind="stable")]
    target = np.empty(len(heads), np.int64)
    target[by_byte] = np.cumsum(run_size[by_byte]) - run_size[by_byte]

    owner = np.repeat(owners, sizes + 1)
    first_owner = np.minimum.reduceat(owner[order], np.flatnonzero(new))
    range_of = np.cumsum(new) - 1

    out = [np.zeros(max(0, n - length + 1), bool) for n in sizes]
    flat = np.zeros(int(sum(map(len, out))), bool)
    offset = np.concatenate([[0], np.cumsum([len(x) for x in out])])
    live, row = np.arange(len(texts)), rank[ends]
    for back in range(1, int(sizes.max()) + 1):  # all texts at once, one byte further to the left
        going = sizes[live] >= back
        live, row = live[going], row[going]
        run = run_of[row]
        row = target[run] + row - heads[run]
        if back >= length:
            first = first_owner[range_of[row]]
            flat[offset[live] + sizes[live] - back] = first < owners[live]
    return [flat[a:b] for a, b in zip(offset[:-1], offset[1:], strict=True)]
