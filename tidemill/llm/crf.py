"""A linear-chain conditional random field (CRF) that tags words as inside or outside a span (Lafferty et al. 2001).

With two tags, a sequence's score is the sum of the *emission* scores of the in-span words, plus a transition score
(*coupling*) for each adjacent in-span pair. An emission score is a bias plus the weights of the word and its prefixes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemill.llm.optimize import minimize
from tidemill.llm.ragged import iter_batch_slices
from tidemill.llm.words import Words

PREFIX_LENGTHS = (8, 7, 6, 5, 4, 3)

# Initial bias: without evidence, a word is tagged as outside a span.
_PRIOR = -8.0
_STEPS_PER_LANE, _WORDS_PER_PASS = 128, 400_000
# For training: context words kept on each side of a word with a feature, and background run length for the rest.
_CONTEXT, _PLAIN_RUN = 2, 128


def feature_names(vocabulary: pa.Array) -> list[pa.Array]:
    """Return word and prefix features, one array per type, most specific first. Whole-word prefixes are null."""
    words = pc.utf8_lower(vocabulary.cast(pa.string()))
    lengths = pc.utf8_length(words)

    def extract_prefixes(length: int) -> pa.Array:
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "", "*"
        )
        return pc.if_else(pc.greater(lengths, length), prefixes, None)

    return [words, *map(extract_prefixes, PREFIX_LENGTHS)]


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF: ``features`` and their ``weights``, a ``bias`` and a transition score (``coupling``)."""

    features: list[str]
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being inside a span."""
        feature_ids = _lookup_feature_indices(
            feature_names(words.vocabulary), pa.array(self.features, pa.string())
        )
        emissions = self.bias + np.append(self.weights, 0)[feature_ids].sum(axis=0)
        marginals = np.zeros(len(words.codes))
        for text_slice in iter_batch_slices(words.bounds, _WORDS_PER_PASS):
            bounds = words.bounds[text_slice.start : text_slice.stop + 1]
            batch = slice(bounds[0], bounds[-1])
            marginals[batch] = forward_backward(
                emissions[words.codes[batch]], self.coupling, bounds - bounds[0]
            ).marginals
        return marginals


def fit_tagger(
    words: Words, labels: np.ndarray, l2: float = 0.02, prefix_l2: float = 0.2
) -> SpanTagger:
    """Fit a CRF to the in-span ``labels`` by maximum likelihood. Only features seen inside a span get a weight.

    Prefixes are regularised more strongly than whole words, so they only dominate for rare words. Words far from any
    feature are indistinguishable to the model, so one short, reweighted background run represents them all.
    """
    features_by_type = feature_names(words.vocabulary)
    positive_codes = np.unique(words.codes[labels])
    features = (
        pa.concat_arrays([names.take(positive_codes) for names in features_by_type])
        .drop_null()
        .unique()
        .sort()
    )
    feature_ids = _lookup_feature_indices(features_by_type, features)
    penalties = np.append(
        np.where(pc.ends_with(features, "*"), prefix_l2, l2), [l2, 1.0]
    )

    feature_positions = np.flatnonzero(
        (feature_ids < len(features)).any(axis=0)[words.codes]
    )
    context = np.unique(
        (feature_positions[:, None] + np.arange(-_CONTEXT, _CONTEXT + 1)).clip(
            0, len(labels) - 1
        )
    )
    background_runs = (len(labels) - len(context)) / _PLAIN_RUN
    feature_ids, labels, bounds = (
        feature_ids[:, words.codes[context]],
        labels[context],
        np.searchsorted(context, words.bounds),
    )
    num_couplings = np.count_nonzero(
        labels[1:] & labels[:-1] & _transition_mask(bounds)[1:-1]
    )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = _PRIOR + params[-2], params[-1]
        emissions = bias + np.append(params[:-2], 0)[feature_ids].sum(axis=0)
        posterior = forward_backward(emissions, coupling, bounds)
        background = forward_backward(
            np.full(_PLAIN_RUN, bias), coupling, np.array([0, _PLAIN_RUN])
        )
        residuals = posterior.marginals - labels
        gradient = [
            *sum(np.bincount(ids, residuals, len(features) + 1) for ids in feature_ids)[
                :-1
            ],
            residuals.sum() + background_runs * background.marginals.sum(),
            posterior.couplings
            + background_runs * background.couplings
            - num_couplings,
        ]
        loss = (
            posterior.log_partition
            + background_runs * background.log_partition
            - emissions[labels].sum()
            - coupling * num_couplings
        )
        return loss + penalties @ params**2 / 2, gradient + penalties * params

    params = minimize(compute_loss_and_gradient, len(features) + 2, tolerance=1e-5)
    return SpanTagger(
        features.to_pylist(), params[:-2], _PRIOR + params[-2], params[-1]
    )


class Posterior(NamedTuple):
    """Per-word in-span probabilities, the expected number of adjacent in-span pairs, and the log partition function."""

    marginals: np.ndarray
    couplings: float
    log_partition: float


def forward_backward(
    emissions: np.ndarray, coupling: float, bounds: np.ndarray
) -> Posterior:
    """Compute the exact posterior of the sequences delimited by ``bounds``."""
    odds = np.exp(emissions.clip(-100, 100))
    transitions = np.where(
        _transition_mask(bounds), np.exp(np.clip(coupling, -50, 50)), 1.0
    )
    forward = _compute_forward_odds(odds, transitions[:-1])
    backward = _compute_forward_odds(odds[::-1], transitions[:0:-1])[::-1]
    smoothed = forward * (backward / odds)
    pair_odds = transitions[1:-1] * forward[:-1] * backward[1:]
    couplings = np.sum(
        pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds),
        where=_transition_mask(bounds)[1:-1],
    )
    return Posterior(smoothed / (1 + smoothed), couplings, np.log1p(forward).sum())


def _transition_mask(bounds: np.ndarray) -> np.ndarray:
    """Return whether a transition precedes each word and follows the last one. Sequence boundaries are false."""
    has_transition = np.ones(bounds[-1] + 1, bool)
    has_transition[bounds] = False
    return has_transition


def _compute_forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each word's in-span odds given the words up to it: a' = odds * (1 + transition * a) / (1 + a).

    The words are split into short lanes processed in lockstep. The first pass computes each lane's 2 x 2 transfer
    matrix, which gives every lane its exact initial odds for the second pass. One long text therefore costs the same
    as many short ones.
    """
    num_words = len(odds)
    odds, transitions = (
        np.pad(values, (0, -num_words % _STEPS_PER_LANE))
        .reshape(-1, _STEPS_PER_LANE)
        .T.copy()
        for values in (odds, transitions)
    )
    num_lanes = odds.shape[1]
    outside, inside = np.repeat(np.eye(2)[:, :, None], num_lanes, axis=2)
    for word_odds, transition in zip(odds, transitions):
        outside, inside = outside + inside, word_odds * (outside + transition * inside)
        scale = 1 / outside[0]
        outside *= scale
        inside *= scale
    initial_odds = [0.0]
    for out_out, in_out, out_in, in_in in zip(*outside.tolist(), *inside.tolist()):
        initial_odds.append(
            (out_in + in_in * initial_odds[-1]) / (out_out + in_out * initial_odds[-1])
        )
    prev_odds = np.array(initial_odds[:-1])
    for word_odds, transition in zip(odds, transitions):
        word_odds *= (1 + transition * prev_odds) / (1 + prev_odds)
        prev_odds = word_odds
    return odds.T.ravel()[:num_words]


def _lookup_feature_indices(
    features_by_type: list[pa.Array], features: pa.Array
) -> np.ndarray:
    """Return the index into ``features`` for each (feature type, word), or ``len(features)`` if there is no match."""
    return np.stack(
        [
            pc.index_in(names, value_set=features).fill_null(len(features)).to_numpy()
            for names in features_by_type
        ]
    )
