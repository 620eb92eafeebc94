"""Suffix ordering of long sequences by prefix doubling."""

from __future__ import annotations

import numpy as np


def linear_order(keys: np.ndarray) -> np.ndarray:
    """A stable order of non-negative integers, by 16 bits at a time, which numpy sorts in linear time."""
    order = np.argsort((keys & 0xFFFF).astype(np.uint16), kind="stable")
    for shift in range(16, int(keys.max(initial=0)).bit_length(), 16):
        order = order.take(np.argsort(((keys >> shift) & 0xFFFF).astype(np.uint16).take(order), kind="stable"))
    return order


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """1 for the smallest key, 2 for the next and so on."""
    order = linear_order(keys)
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.diff(keys.take(order), prepend=-1) != 0)
    return rank


def prefix_keys(codes: np.ndarray, length: int) -> np.ndarray:
    """For each position a number that sorts like the ``length`` codes from there on (rounded up to a power of two).

    Codes are 0 or more. Equal stretches have equal numbers. Past the end comes a code below all others.
    """
    key, covered = codes.astype(np.int64) + 1, 1
    bits = int(key.max(initial=1)).bit_length()
    while covered < length:
        if 2 * bits > 62:
            key = dense_ranks(key)
            bits = int(key.max()).bit_length()
        after = np.zeros_like(key)
        after[:-covered or None] = key[covered:]
        key, bits, covered = (key << bits) | after, 2 * bits, 2 * covered
    return key
