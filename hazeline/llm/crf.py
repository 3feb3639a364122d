"""A linear-chain conditional random field (CRF) that tags tokens as inside or outside a span.

With two tags, and texts that start and end in the outside state, every path enters a span as often
as it leaves one. The transition weights therefore reduce to a single inside-to-inside weight, and
the rest is absorbed into the bias.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.texts import ChunkedTexts, offsets_to_parent_indices
from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
ITERATIONS = 40
PENALTY = 0.05

_MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class SpanTagger:
    """CRF parameters: feature weights and bias for the inside tag, and the inside-to-inside transition weight ``stay``."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    stay: float

    def marginals(self, tokens: ChunkedTexts) -> np.ndarray:
        """Return each token's marginal probability of being inside a span, given its full text."""
        return self.forward_backward(
            tokens,
            lookup_feature_indices(
                extract_token_features(tokens.distinct), self.features
            ),
        )[0]

    def forward_backward(
        self, tokens: ChunkedTexts, feature_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `compute_marginals` on tokens, using precomputed indices from `lookup_feature_indices`."""
        scores = np.append(self.weights, 0)[feature_indices].sum(axis=0) + self.bias
        odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        return compute_marginals(
            odds[tokens.codes], tokens.offsets, math.exp(self.stay)
        )


def extract_token_features(tokens: pa.Array) -> list[pa.Array]:
    """Return one array per feature template: the lowercased tokens, then their proper prefixes (null if too short)."""
    lowercased = pc.utf8_lower(tokens).cast(pa.string())
    lengths = pc.utf8_length(lowercased)
    prefixes = [
        pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_slice_codeunits(lowercased, 0, length),
            None,
        )
        for length in PREFIX_LENGTHS
    ]
    return [pc.binary_join_element_wise(lowercased, "$", ""), *prefixes]


def lookup_feature_indices(
    token_features: list[pa.Array], features: pa.Array
) -> np.ndarray:
    """Map the output of `extract_token_features` to indices in ``features``, or to ``len(features)`` if missing."""
    indices = pc.index_in(pa.chunked_array(token_features), features).fill_null(
        len(features)
    )
    return indices.to_numpy().reshape(len(token_features), -1)


def fit_tagger(
    tokens: ChunkedTexts, is_inside: np.ndarray, iterations: int = ITERATIONS
) -> SpanTagger:
    """Maximise the L2-regularised conditional likelihood of labelled tokens with resilient backpropagation (Rprop).

    The features are the words observed inside a span and the prefixes shared by at least two of them.
    """
    observed_counts = np.bincount(tokens.codes, is_inside, len(tokens.distinct))
    token_features = extract_token_features(tokens.distinct)
    words, *prefixes = extract_token_features(
        pc.utf8_lower(tokens.distinct.filter(observed_counts > 0)).unique()
    )
    prefixes, prefix_counts = (
        pa.chunked_array(prefixes).drop_null().value_counts().flatten()
    )
    features = pa.concat_arrays([words, prefixes.filter(pc.greater(prefix_counts, 1))])
    feature_indices = lookup_feature_indices(token_features, features)
    text_indices = offsets_to_parent_indices(tokens.offsets)
    observed_transitions = (
        is_inside[1:] & is_inside[:-1] & (text_indices[1:] == text_indices[:-1])
    ).sum()

    parameters = np.append(np.zeros(len(features)), [-8.0, 0.0])
    step_sizes = np.full(len(parameters), 0.3)
    prev_sign = np.zeros(len(parameters))
    for _ in range(iterations):
        tagger = SpanTagger(features, parameters[:-2], *parameters[-2:])
        inside_probs, pair_probs = tagger.forward_backward(tokens, feature_indices)
        residuals = observed_counts - np.bincount(
            tokens.codes, inside_probs, len(observed_counts)
        )
        feature_grad = np.bincount(
            feature_indices.ravel(),
            np.tile(residuals, len(feature_indices)),
            len(features) + 1,
        )[:-1]
        grad_sign = np.sign(
            np.append(
                feature_grad, [residuals.sum(), observed_transitions - pair_probs.sum()]
            )
            - PENALTY * parameters
        )
        step_sizes = np.minimum(
            step_sizes
            * np.select(
                [grad_sign * prev_sign > 0, grad_sign * prev_sign < 0], [1.2, 0.5], 1
            ),
            1,
        )
        prev_sign = np.where(grad_sign * prev_sign < 0, 0, grad_sign)
        parameters = parameters + step_sizes * prev_sign
    return SpanTagger(features, parameters[:-2], *parameters[-2:])


def compute_marginals(
    odds: np.ndarray, offsets: np.ndarray, transition: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return, per token, P(inside) and P(this and the previous token are both inside).

    ``odds`` and ``transition`` are the exponentiated emission and inside-to-inside weights. The texts
    are concatenated into one chain, each followed by a separator token that is forced to be outside.
    """
    positions = np.arange(len(odds)) + offsets_to_parent_indices(offsets)
    chain = np.zeros(len(odds) + len(offsets))
    chain[positions] = odds
    prev_inside = _forward_pass(chain, transition)[positions]
    next_inside = _forward_pass(chain[::-1], transition)[::-1][positions]
    forward = 1 + (transition - 1) * prev_inside
    posterior_odds = odds * forward * (1 + (transition - 1) * next_inside)
    inside_probs = posterior_odds / (1 + posterior_odds)
    return inside_probs, inside_probs * transition * prev_inside / forward


def _forward_pass(odds: np.ndarray, transition: float) -> np.ndarray:
    """Return, for each token, the probability that the previous token is inside, given all preceding tokens.

    The chain is split into blocks that are processed together in two vectorised passes. The first
    starts from both possible tags to get each block's transfer matrix, and the second starts from
    each block's actual input probability.
    """
    block_size = math.isqrt(len(odds) // 16) + 1
    blocks = np.pad(odds, (0, -len(odds) % block_size)).reshape(-1, block_size).T.copy()
    outside, inside = np.eye(2)[:, :, None]
    for row in blocks:
        outside, inside = outside + inside, row * (outside + transition * inside)
        scale = 1 / (outside[0] + inside[0])
        outside, inside = outside * scale, inside * scale

    block_inputs = [0.0]
    for from_outside, from_inside, total in zip(
        *inside.tolist(), (outside[1] + inside[1]).tolist()
    ):
        prev_inside = block_inputs[-1]
        block_inputs.append(
            ((1 - prev_inside) * from_outside + prev_inside * from_inside)
            / (1 - prev_inside + prev_inside * total)
        )

    prev_inside = np.array(block_inputs[:-1])
    for row in blocks:
        filtered_odds = row * (1 + (transition - 1) * prev_inside)
        row[:], prev_inside = prev_inside, filtered_odds / (1 + filtered_odds)
    return blocks.T.ravel()[: len(odds)]
