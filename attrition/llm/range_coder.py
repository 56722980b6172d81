"""A static range asymmetric numeral system (rANS) for token ids, in numpy.

All blocks share one frequency table. A block is dealt over interleaved lanes:
lane ``j`` codes the tokens at ``j``, ``j + lanes``, and so on, so that every
step handles one token of each lane at once. A block carries its final lane
states, which is all that a decoder needs to start there.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
MAX_LANES, TOKENS_PER_LANE = 512, 64


class FrequencyTable:
    """Token frequencies scaled to a sum of ``2**SCALE_BITS``; every token counted keeps at least 1."""

    def __init__(self, counts: np.ndarray):
        """``counts``: by token id, with at least one above 0 and fewer ids than the scale."""
        total = 1 << SCALE_BITS
        used = counts > 0
        share = np.where(used, np.maximum(1, np.floor(counts / counts.sum() * total)), 0).astype(np.int64)
        # Rounding leaves a few units over or short; the most frequent tokens take them.
        order = np.argsort(-share, kind="stable")
        gap = total - int(share.sum())
        if gap >= 0:
            share[order[0]] += gap
        else:
            for i in order:
                step = min(-gap, int(share[i]) - 1)
                share[i] -= step
                gap += step
                if not gap:
                    break
        self.most_common = int(order[0])
        self.frequency = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.token = np.repeat(np.arange(len(share)), share).astype(np.uint16 if len(share) <= 1 << 16 else np.uint32)


def encode(tokens: np.ndarray, table: FrequencyTable) -> bytes:
    """Lane count, lane states and 32-bit words of one block. All tokens must be in the table."""
    lanes = int(min(MAX_LANES, max(1, len(tokens) // TOKENS_PER_LANE)))
    steps = -(-len(tokens) // lanes)
    padded = np.full(steps * lanes, table.most_common, np.int64)
    padded[: len(tokens)] = tokens
    frequency = table.frequency[padded].reshape(steps, lanes)
    start = table.start[padded].reshape(steps, lanes)
    state = np.full(lanes, _LOW, np.uint64)
    words = []
    for i in range(steps - 1, -1, -1):
        f = frequency[i]
        full = state >= ((_LOW >> _SCALE) << _WORD) * f
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> _WORD, state)
        quotient = state // f
        state = (quotient << _SCALE) + (state - quotient * f) + start[i]
    head = np.array([lanes], "<u4").tobytes() + state.astype("<u8").tobytes()
    return head + b"".join(w.tobytes() for w in reversed(words))


def decode(block: bytes, n_tokens: int, table: FrequencyTable) -> np.ndarray:
    """The block's token ids."""
    lanes = int(np.frombuffer(block, "<u4", 1)[0])
    state = np.frombuffer(block, "<u8", lanes, 4).astype(np.uint64)
    words = np.frombuffer(block, "<u4", offset=4 + 8 * lanes).astype(np.uint64)
    steps = -(-n_tokens // lanes)
    out = np.empty((steps, lanes), table.token.dtype)
    at = 0
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for i in range(steps):
        slot = state & mask
        token = table.token[slot.view(np.int64)]
        out[i] = token
        state = table.frequency[token] * (state >> _SCALE) + slot - table.start[token]
        short = np.flatnonzero(state < _LOW)
        state[short] = (state[short] << _WORD) | words[at : at + len(short)]
        at += len(short)
    return out.reshape(-1)[:n_tokens]
