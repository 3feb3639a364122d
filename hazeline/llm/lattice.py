"""Lattices of all segmentations of byte strings into vocabulary pieces, marginalised with the forward algorithm."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from hazeline.llm.texts import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    get_binary_buffers,
    group_into_ranges,
)
from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum size of a lattice (bytes times models). A single long string may exceed it.
_MAX_LATTICE_CELLS = 2**19


class PieceTrie:
    """A trie over a byte-level vocabulary, with vectorised traversal for many strings. Piece ids follow input order."""

    def __init__(self, pieces: Iterable[bytes]):
        transitions: dict[int, int] = {}
        piece_id_by_node: dict[int, int] = {}
        self.is_cut = np.ones((256, 256), bool)
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            piece_id_by_node[node] = piece_id
        self.size = len(piece_id_by_node)
        self.steps = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(piece_id_by_node)] = list(piece_id_by_node.values())

        # If two bytes are never adjacent within a piece, every segmentation has a boundary between them.
        parents, last_bytes = np.divmod(self.steps.to_numpy(), 256)
        self.is_cut[last_bytes[parents[parents > 0] - 1], last_bytes[parents > 0]] = (
            False
        )

    def lattices(
        self, strings: pa.Array, num_models: int = 1
    ) -> Iterator[tuple[slice, "Lattice"]]:
        """Yield consecutive slices of ``strings``, each with a lattice of bounded size. Strings must be non-empty."""
        for start, stop in group_into_ranges(
            get_binary_buffers(strings)[1], _MAX_LATTICE_CELLS // num_models
        ):
            yield slice(start, stop), Lattice(self, strings[start:stop])


class Lattice:
    """A segmentation graph with a node for each byte boundary of each string and an edge for each matching piece."""

    def __init__(self, trie: PieceTrie, strings: pa.Array):
        data, offsets = get_binary_buffers(strings)
        string_indices = offsets_to_parent_indices(offsets)
        remaining_bytes = offsets[string_indices + 1] - np.arange(len(data))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            nodes = trie.steps.get_indexer(nodes << 8 | data[starts + len(matches)]) + 1
            piece_ids = trie.piece_at[nodes]
            matches.append((starts[piece_ids >= 0], piece_ids[piece_ids >= 0]))
            can_extend = (nodes > 0) & (remaining_bytes[starts] > len(matches))
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        starts, self._pieces = map(np.concatenate, zip(*matches))
        lengths = np.repeat(
            np.arange(1, len(matches) + 1), [len(piece_ids) for _, piece_ids in matches]
        )
        self._vocabulary_size = trie.size
        self._owner = string_indices[starts]
        self._tails = starts + self._owner
        self._heads = self._tails + lengths
        self._first_nodes = offsets[:-1] + np.arange(len(strings))
        self._last_nodes = offsets[1:] + np.arange(len(strings))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each string's log-likelihood over all segmentations, for each column of piece log-probabilities."""
        return self._sweep(
            self._tails, self._heads, self._first_nodes, log_probabilities
        )[self._last_nodes]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece in the weighted strings under a single model."""
        log_probs_2d = log_probabilities[:, None]
        forward = self._sweep(
            self._tails, self._heads, self._first_nodes, log_probs_2d
        )[:, 0]
        backward = self._sweep(
            self._heads, self._tails, self._last_nodes, log_probs_2d
        )[:, 0]
        edge_log_probs = (
            forward[self._tails]
            + log_probabilities[self._pieces]
            + backward[self._heads]
        )
        posterior = np.exp(edge_log_probs - forward[self._last_nodes][self._owner])
        return np.bincount(
            self._pieces, posterior * weights[self._owner], self._vocabulary_size
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
        log_probabilities: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths from the origin to each node, advancing all strings one byte per step."""
        distance = np.abs(sources - origins[self._owner])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        log_sums = np.full(
            (self._last_nodes[-1] + 1, log_probabilities.shape[1]), -np.inf
        )
        log_sums[origins] = 0
        bounds = sizes_to_offsets(np.bincount(distance)).tolist()
        for step in map(slice, bounds, bounds[1:]):
            incoming = log_sums.take(sources[step], axis=0) + log_probabilities.take(
                piece_ids[step], axis=0
            )
            current = log_sums.take(targets[step], axis=0)
            # Equivalent to np.logaddexp, which is not vectorised.
            difference = np.abs(current - incoming).clip(max=50)
            log_sums[targets[step]] = np.maximum(current, incoming) + np.log1p(
                np.exp(-difference)
            )
        return log_sums
