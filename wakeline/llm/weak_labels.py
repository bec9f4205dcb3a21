"""A label model that estimates the accuracy of overlapping, conflicting or abstaining labellers without ground truth.

Implements the model of Dawid and Skene (1979) as used in data programming (Ratner et al., 2016). Each labeller votes
positive (1), votes negative (-1) or abstains (0), conditionally independent of the others given the row's class.
Expectation-maximisation estimates the vote rates from the agreement between labellers.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from wakeline.llm.linear import sigmoid

# Pseudo-counts of negative votes, abstentions and positive votes for the negative (bad) and positive (good) class.
# They break the symmetry between the classes and provide a fallback for a class that is absent from the data.
_PRIOR_COUNTS = np.array([[2.0, 2.0, 0.1], [0.1, 2.0, 2.0]])
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Vote rates (``rates[labeller, class, vote + 1]``), the positive class prior, and each labeller's accuracy."""

    rates: np.ndarray
    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> Self:
        """Fit on the distinct vote patterns and their counts, initialising from a soft majority vote."""
        probs = sigmoid(2.0 * votes.sum(axis=1))
        while True:
            model = cls._maximise(votes, counts, probs)
            prev_probs, probs = probs, model.posterior(votes)
            if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
                return model

    @classmethod
    def _maximise(
        cls, votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
    ) -> Self:
        class_counts = np.stack([1 - probs, probs], axis=1) * counts[:, None]
        vote_counts = (
            np.einsum("rc,rlv->lcv", class_counts, np.eye(3)[votes + 1]) + _PRIOR_COUNTS
        )
        correct = vote_counts[:, 0, 0] + vote_counts[:, 1, 2]
        incorrect = vote_counts[:, 0, 2] + vote_counts[:, 1, 0]
        prior = (class_counts[:, 1].sum() + 1) / (counts.sum() + 2)
        return cls(
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
            float(prior),
            correct / (correct + incorrect),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive (good) class for each row of votes."""
        log_likelihood_ratios = np.log(self.rates[:, 1] / self.rates[:, 0])
        row_log_ratios = log_likelihood_ratios[
            np.arange(len(log_likelihood_ratios)), votes + 1
        ].sum(axis=1)
        return sigmoid(row_log_ratios + np.log(self.good_share / (1 - self.good_share)))
