"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) on batches of sequences.

A batch holds the concatenated tokens of its sequences, with the token ``counts`` per sequence. Tag 0 means
outside any span, and each sequence is implicitly padded with a tag 0 token at both ends.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from loanbook.llm.arrays import change_mask, counts_to_offsets, counts_to_group_ids

# Initial penalty for each token in a span, so that unseen tokens default to the outside tag.
_SPAN_COST = 7.0
# Most features never contribute to an error. Pruning them keeps the model that each task loads small.
_NEGLIGIBLE_WEIGHT = 0.005


@dataclass(frozen=True)
class LabelledBatch:
    """A batch with gold ``tags``. ``features`` holds 64-bit hashes with shape ``(n_templates, n_tokens)``."""

    features: np.ndarray
    tags: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CRFModel:
    """CRF parameters: a ``weights`` row per known feature, a final zero row for unknown ones, and tag ``transitions``."""

    known: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and tag."""
        return sum(
            self.weights.take(self.known.get_indexer(template), axis=0)
            for template in features
        )


def stack_feature_hashes(*templates: np.ndarray) -> np.ndarray:
    """Stack feature hashes, offset by template index so that equal values in different templates don't collide."""
    return np.stack(templates) + np.arange(len(templates), dtype=np.uint64)[:, None]


def fit(
    batches: Iterable[LabelledBatch],
    n_tags: int,
    steps: int,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> CRFModel:
    """Train a CRF by maximising the L2-regularised conditional log-likelihood with AdaGrad.

    Each step uses one batch. All batches are used equally often, for at least ``steps`` steps and three epochs.
    """
    # To save memory, store each batch as compact feature indices plus its distinct hashes.
    indexed_batches = [_index_features(batch) for batch in batches]
    hashes = np.concatenate(
        [np.zeros(0, np.uint64), *(batch_hashes for _, batch_hashes in indexed_batches)]
    )
    hashes.sort()
    run_starts = np.flatnonzero(change_mask(hashes))
    vocabulary = hashes[run_starts]
    batches_per_feature = np.diff(run_starts, append=len(hashes))
    del hashes
    indexed_batches = [
        (batch, vocabulary.searchsorted(batch_hashes).astype(np.int32))
        for batch, batch_hashes in indexed_batches
    ]

    weights = np.zeros((len(vocabulary) + 1, n_tags), np.float32)
    transitions = np.zeros((n_tags, n_tags))
    transitions[:, 1:] = -_SPAN_COST
    weight_accumulator = np.full(weights.shape, 0.01, np.float32)
    transition_accumulator = np.full(transitions.shape, 0.01)
    n_epochs = max(3, -(-steps // max(len(indexed_batches), 1)))
    for batch_index in np.random.default_rng(seed).permutation(
        np.tile(np.arange(len(indexed_batches)), n_epochs)
    ):
        batch, feature_ids = indexed_batches[batch_index]
        local_ids = batch.features.astype(np.int64)
        emissions = weights[feature_ids].take(local_ids, axis=0).sum(axis=0)
        emission_grad, transition_grad = _compute_gradients(
            emissions, transitions, batch
        )
        # Split each feature's L2 penalty across the batches that contain it, so that updates stay sparse.
        weight_grad = (
            l2_penalty * weights[feature_ids] / batches_per_feature[feature_ids, None]
        )
        for tag, tag_grad in enumerate(emission_grad.T):
            weight_grad[:, tag] += np.bincount(
                local_ids.ravel(), np.tile(tag_grad, len(local_ids)), len(feature_ids)
            )
        weight_accumulator[feature_ids] += weight_grad**2
        weights[feature_ids] -= (
            learning_rate * weight_grad / np.sqrt(weight_accumulator[feature_ids])
        )
        transition_accumulator += transition_grad**2
        transitions -= learning_rate * transition_grad / np.sqrt(transition_accumulator)
    keep_mask = np.abs(weights[:-1]).max(axis=1) >= _NEGLIGIBLE_WEIGHT
    return CRFModel(
        pd.Index(vocabulary[keep_mask]),
        weights[np.append(keep_mask, True)],
        transitions,
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token marginal tag probabilities and expected transition counts."""
    if not len(emissions):
        return np.zeros(emissions.shape), np.zeros(transitions.shape)
    first, last = _sequence_bounds(counts)
    scores = np.ascontiguousarray(
        _add_boundary_transitions(emissions, transitions, first, last).T
    )
    emission_potentials = np.exp(scores - scores.max(axis=0))
    transition_potentials = np.exp(transitions)
    forward = _forward_pass(emission_potentials, transition_potentials, first)
    backward = _forward_pass(
        emission_potentials[:, ::-1], transition_potentials.T, len(emissions) - 1 - last
    )[:, ::-1]
    prev_forward = np.roll(forward, 1, axis=1)
    incoming = np.einsum("ij,in->jn", transition_potentials, prev_forward)
    incoming[:, first], prev_forward[:, first] = 1, 0
    backward = backward / (incoming * backward).sum(axis=0)
    marginals = (incoming * backward).T
    expected_counts = transition_potentials * np.einsum(
        "in,jn->ij", prev_forward, backward
    )
    expected_counts[0] += marginals[first].sum(axis=0)
    expected_counts[:, 0] += marginals[last].sum(axis=0)
    return marginals, expected_counts


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Decode the most likely tags for each sequence.

    If tag 0's emission score leads by more than any transitions could offset, every best path uses it.
    This holds for nearly all tokens, leaving short ambiguous runs that are decoded together as a batch.
    """
    incoming_gain = transitions - transitions[:, :1]
    outgoing_gain = transitions - transitions[:1]
    max_gain = (incoming_gain.max(axis=0) + outgoing_gain.max(axis=1)).astype(
        emissions.dtype
    )
    candidate_masks = [
        emissions[:, tag] + max_gain[tag] > emissions[:, 0]
        for tag in range(1, len(transitions))
    ]
    ambiguous_tokens = np.flatnonzero(np.any(candidate_masks, axis=0))
    run_starts = np.flatnonzero(
        change_mask(
            ambiguous_tokens - np.arange(len(ambiguous_tokens)),
            counts_to_group_ids(counts)[ambiguous_tokens],
        )
    )
    tags = np.zeros(len(emissions), np.int8)
    if len(ambiguous_tokens):
        run_lengths = np.diff(run_starts, append=len(ambiguous_tokens))
        tags[ambiguous_tokens] = _decode_best_paths(
            emissions[ambiguous_tokens], transitions, run_lengths
        )
    return tags


def _index_features(batch: LabelledBatch) -> tuple[LabelledBatch, np.ndarray]:
    codes, hashes = pd.factorize(batch.features.ravel())
    local_ids = codes.astype(np.min_scalar_type(len(hashes))).reshape(
        batch.features.shape
    )
    return replace(batch, features=local_ids), hashes


def _decode_best_paths(
    emissions: np.ndarray, transitions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    first, last = _sequence_bounds(counts)
    best_scores = _add_boundary_transitions(emissions, transitions, first, last)
    starts_by_length = first[np.argsort(-counts)]
    n_active = len(counts) - np.cumsum(np.bincount(counts))
    backpointers = np.zeros(best_scores.shape, np.int8)
    for step in range(1, counts.max()):
        tokens = starts_by_length[: n_active[step]] + step
        path_scores = best_scores[tokens - 1, :, None] + transitions
        backpointers[tokens] = path_scores.argmax(axis=1)
        best_scores[tokens] += path_scores.max(axis=1)
    tags = best_scores.argmax(axis=1)
    for step in reversed(range(1, counts.max())):
        tokens = starts_by_length[: n_active[step]] + step
        tags[tokens - 1] = backpointers[tokens, tags[tokens]]
    return tags


def _sequence_bounds(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = counts_to_offsets(counts[counts > 0])
    return offsets[:-1], offsets[1:] - 1


def _add_boundary_transitions(
    emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    scores = emissions.astype(np.float64)
    scores[first] += transitions[0]
    scores[last] += transitions[:, 0]
    return scores


def _forward_pass(
    emission_potentials: np.ndarray,
    transition_potentials: np.ndarray,
    first: np.ndarray,
) -> np.ndarray:
    """Run the normalised forward recursion. Each sequence's first matrix has identical rows, which resets the state."""
    steps = transition_potentials[:, :, None] * emission_potentials
    steps[:, :, first] = emission_potentials[:, first]
    return _prefix_products(steps)


def _prefix_products(steps: np.ndarray) -> np.ndarray:
    """Return the normalised first row of each matrix prefix product, using a scan with O(log n) array operations."""
    rows = np.empty(steps.shape[1:])
    rows[:, 0] = steps[0, :, 0]
    if steps.shape[2] > 1:
        pair_products = np.einsum("ijn,jkn->ikn", steps[:, :, :-1:2], steps[:, :, 1::2])
        rows[:, 1::2] = _prefix_products(pair_products / pair_products.sum(axis=(0, 1)))
        rows[:, 2::2] = np.einsum("in,ijn->jn", rows[:, 1:-1:2], steps[:, :, 2::2])
    return rows / rows.sum(axis=0)


def _compute_gradients(
    emissions: np.ndarray, transitions: np.ndarray, batch: LabelledBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients: expected minus observed tag and transition counts."""
    marginals, expected_counts = forward_backward(emissions, transitions, batch.counts)
    first, last = _sequence_bounds(batch.counts)
    prev_tags = np.roll(batch.tags, 1)
    prev_tags[first] = 0
    marginals[np.arange(len(marginals)), batch.tags] -= 1
    np.subtract.at(expected_counts, (prev_tags, batch.tags), 1)
    np.subtract.at(expected_counts, (batch.tags[last], 0), 1)
    return marginals, expected_counts
