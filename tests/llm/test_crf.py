"""Tests for conditional random field inference, checked against brute-force enumeration, and for tokenization."""

import re
from itertools import pairwise, product

import numpy as np
import pytest

from loanbook.llm import crf
from loanbook.llm.tokens import Tokens

COUNTS = np.array([0, 1, 5, 0, 2, 6, 3, 0])


def compute_path_scores(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: sum(emissions[np.arange(len(path)), path])
        + sum(transitions[step] for step in pairwise([0, *path, 0]))
        for path in product(range(len(transitions)), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(12))
def test_marginals_and_viterbi_paths_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(0, 1 + seed / 2, (COUNTS.sum(), 3))
    transitions = rng.normal(0, 1.5, (3, 3))
    marginals = []
    transition_counts = np.zeros((3, 3))
    best_labels = []
    for sequence in filter(len, np.split(emissions, np.cumsum(COUNTS))):
        scores = compute_path_scores(sequence, transitions)
        sequence_marginals = np.zeros(sequence.shape)
        log_partition = np.logaddexp.reduce(list(scores.values()))
        for path, score in scores.items():
            sequence_marginals[np.arange(len(path)), path] += np.exp(
                score - log_partition
            )
            np.add.at(
                transition_counts,
                ([0, *path], [*path, 0]),
                np.exp(score - log_partition),
            )
        marginals.append(sequence_marginals)
        best_labels += max(scores, key=scores.get)
    actual = crf.forward_backward(emissions, transitions, COUNTS)
    assert np.allclose(actual[0], np.vstack(marginals)) and np.allclose(
        actual[1], transition_counts
    )
    assert crf.viterbi(emissions, transitions, COUNTS).tolist() == best_labels


def test_very_long_sequence_does_not_underflow():
    emissions = np.random.default_rng(0).normal(0, 30, (300_001, 2))
    marginals, _ = crf.forward_backward(
        emissions, np.array([[0, -9.0], [-3, 2]]), np.array([len(emissions)])
    )
    assert np.allclose(marginals.sum(axis=1), 1)


def test_token_offsets_are_correct_and_hashes_ignore_case_and_position():
    texts = ["Größe, 42x", "", "\U0001f600größe_42X"]
    tokens = Tokens(texts, symbols=True)
    joined = "\n".join(texts)
    words = [joined[start:end].lower() for start, end in zip(tokens.start, tokens.end)]
    assert words == re.findall(
        r"[^\W_]+|\S", joined.lower()
    ) and tokens.counts.tolist() == [3, 0, 4]
    assert (
        len(set(zip(words, tokens.hashes())))
        == len(set(words))
        == len(set(tokens.hashes()))
    )
    assert tokens.shifted(np.arange(1, 8), 2).tolist() == [3, 0, 0, 6, 7, 0, 0]
    assert tokens.shifted(np.arange(1, 8), -1).tolist() == [0, 1, 2, 0, 4, 5, 6]
