"""Online learning for context mixing: a gated logistic mixer and an adaptive probability map (APM).

A lane is the sequence of digits in one text that share a gate. Each lane has its own mixer and APM
weights, updated by a gradient step after every block and several times within the first block.
Updates are vectorised across lanes, replacing a loop over bits with two matrix products per step.
"""

import math
from itertools import pairwise

import numpy as np

from tractwise.llm.bit_predictors import GATE_POSITIONS, NUM_PREDICTORS, ByteStream
from tractwise.llm.context_table import DIGIT_BITS, LOG_ODDS_UNIT, ContextTable
from tractwise.llm.text import lengths_to_offsets

BLOCK_DIGITS = 128

# Also update weights at these digit offsets in a lane's first block, so short texts adapt too.
_WARMUP_STEPS = (1, 2, 4, 8, 16, 32, 64)

# Blocks scored per batch, sized to keep the arrays in the CPU cache.
_BLOCKS_PER_BATCH = 64
_PADDING = -1

# The word-prefix predictor starts with the highest weight.
_INITIAL_WEIGHTS = (0.25, 0.25, 0.2, 0.4)
_MIXER_RATE, _MAP_RATE = 0.002, 0.0005

# Knots of the APM: a piecewise linear map of the log odds through the origin, with learned slopes.
_CALIBRATION_KNOTS = (1, 3)
_MAX_SURPRISAL = 60

# Maps each predictor's input for a bit to the mixer's output for that bit.
_INPUT_PROJECTION = np.tile(
    np.eye(DIGIT_BITS, dtype=np.float32) * LOG_ODDS_UNIT, (NUM_PREDICTORS, 1)
)


def code_lengths(
    stream: ByteStream, table: ContextTable, fallback_table: ContextTable | None = None
) -> np.ndarray:
    """Return each text's code length in bits, using contexts from ``table`` and ``fallback_table``.

    Log odds are signed in favour of the true bit. This does not leak the label: the mixer and APM
    are odd functions of the log odds, so the probabilities of the two bit values sum to 1.
    """
    blocks, n_blocks, n_padding = _build_lanes(stream, table, fallback_table)
    longest_first = np.argsort(-n_blocks)
    block_offsets = lengths_to_offsets(n_blocks)[longest_first]
    initial_weights = (
        np.repeat(np.float32(_INITIAL_WEIGHTS), DIGIT_BITS)[:, None] * _INPUT_PROJECTION
    )
    weights = np.tile(initial_weights, (len(n_blocks), 1, 1))
    apm_weights = np.zeros((len(n_blocks), 1, len(_CALIBRATION_KNOTS)), np.float32)
    nats = np.zeros(len(n_blocks))
    for step in range(n_blocks.max()):
        n_active = np.count_nonzero(n_blocks > step)
        for digit_start, digit_end in pairwise(
            (0, *(() if step else _WARMUP_STEPS), BLOCK_DIGITS)
        ):
            lanes_per_batch = (
                _BLOCKS_PER_BATCH * BLOCK_DIGITS // (digit_end - digit_start)
            )
            for lane_start in range(0, n_active, lanes_per_batch):
                lanes = slice(lane_start, min(lane_start + lanes_per_batch, n_active))
                inputs = blocks[
                    block_offsets[lanes] + step, digit_start:digit_end
                ].astype(np.float32)
                nats[longest_first[lanes]] += _score_and_update_block(
                    inputs, weights[lanes], apm_weights[lanes]
                )
    # A padding digit has zero log odds, so it contributes no gradient and costs exactly four bits.
    return (
        (nats / math.log(2) - DIGIT_BITS * n_padding)
        .reshape(len(GATE_POSITIONS), -1)
        .sum(axis=0)
    )


def _build_lanes(
    stream: ByteStream, table: ContextTable, fallback_table: ContextTable | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return prediction blocks ordered by lane, and each lane's block and padding digit counts."""
    positions_by_gate = stream.by_gate()
    lane_sizes = np.stack(
        [
            np.diff(np.searchsorted(positions, stream.offsets))
            for positions in positions_by_gate
        ]
    )
    n_padding = -lane_sizes % BLOCK_DIGITS
    gate_offsets = lengths_to_offsets((lane_sizes + n_padding).sum(axis=1))
    predictions = np.empty((gate_offsets[-1], len(_INPUT_PROJECTION)), np.int8)
    for gate, digit_index in enumerate(GATE_POSITIONS):
        padded = np.insert(
            positions_by_gate[gate],
            np.repeat(np.cumsum(lane_sizes[gate]), n_padding[gate]),
            _PADDING,
        )
        gate_predictions = predictions[gate_offsets[gate] : gate_offsets[gate + 1]]
        gate_predictions[:] = stream.predictions(
            table, padded, digit_index, fallback_table
        )
        gate_predictions[padded == _PADDING] = 0
    n_blocks = (lane_sizes + n_padding) // BLOCK_DIGITS
    return (
        predictions.reshape(-1, BLOCK_DIGITS, len(_INPUT_PROJECTION)),
        n_blocks.ravel(),
        n_padding.ravel(),
    )


def _score_and_update_block(
    inputs: np.ndarray, weights: np.ndarray, apm_weights: np.ndarray
) -> np.ndarray:
    """Return each lane's log loss in nats for one block, and update both weight arrays in place."""
    logits = (inputs @ weights).reshape(len(inputs), 1, -1)
    apm_features = np.empty(
        (len(inputs), len(_CALIBRATION_KNOTS), logits.shape[2]), np.float32
    )
    for i, knot in enumerate(_CALIBRATION_KNOTS):
        logits.clip(-knot, knot, out=apm_features[:, i : i + 1])

    neg_logits = -apm_weights @ apm_features
    neg_logits -= logits
    odds_against = np.exp(
        neg_logits.clip(-_MAX_SURPRISAL, _MAX_SURPRISAL, out=neg_logits), out=neg_logits
    )
    inverse_probs = np.add(odds_against, 1, out=logits)
    errors = np.divide(odds_against, inverse_probs, out=odds_against)

    gradients = inputs.transpose(0, 2, 1) @ errors.reshape(len(inputs), -1, DIGIT_BITS)
    weights += gradients * (_MIXER_RATE * LOG_ODDS_UNIT * _INPUT_PROJECTION)
    apm_weights += _MAP_RATE * (errors @ apm_features.transpose(0, 2, 1))
    return np.log(inverse_probs, out=inverse_probs).sum(axis=(1, 2))
