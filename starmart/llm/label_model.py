"""A weak supervision label model that weights binary rule votes without labelled data.

The true class is a latent variable, and the rules are conditionally independent given that class.
Each rule has separate accuracies on good and bad rows (Dawid and Skene, "Maximum likelihood
estimation of observer error-rates using the EM algorithm", 1979). Abstentions carry no evidence.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

Votes = tuple[int, ...]

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class _BoundedPrior:
    """A prior on a probability, with bounds that the smoothed estimate is clipped to."""

    mean: float
    low: float
    high: float
    weight: float = 20.0

    def estimate(self, successes: float, trials: float) -> float:
        smoothed = (successes + self.mean * self.weight) / (trials + self.weight)
        return min(max(smoothed, self.low), self.high)


# The bounds keep the classes identifiable, even in a single-class corpus: a rule rarely rejects a
# good row and detects only some kinds of bad rows. They also stop any rule from acting as a veto.
_GOOD_CLASS_PRIOR = _BoundedPrior(0.8, 0.1, 0.9)
_GOOD_ACCURACY_PRIOR = _BoundedPrior(0.99, 0.95, 0.995)
_BAD_ACCURACY_PRIOR = _BoundedPrior(0.35, 0.2, 0.8)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows and each rule's per-class accuracy, excluding abstentions."""

    share_of_good: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good versus bad) for every possible vote."""
        return [
            {
                GOOD: math.log(good_accuracy / (1 - bad_accuracy)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_accuracy) / bad_accuracy),
            }
            for good_accuracy, bad_accuracy in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def prior_log_odds(self) -> float:
        """Return the log odds that a row is good when all rules abstain."""
        return math.log(self.share_of_good / (1 - self.share_of_good))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds())
        for rule_index, log_ratios in enumerate(self.evidence()):
            log_odds += lit([log_ratios[BAD], log_ratios[ABSTAIN], log_ratios[GOOD]])[
                votes[rule_index] - BAD
            ]
        return 1 / (1 + exp(-log_odds))

    def distance(self, other: "LabelModel") -> float:
        """Return the Euclidean distance between the parameters of two models."""
        return math.dist(
            (self.share_of_good, *self.accuracy_on_good, *self.accuracy_on_bad),
            (other.share_of_good, *other.accuracy_on_good, *other.accuracy_on_bad),
        )


def _estimate_accuracy(
    counts: Mapping[Votes, float],
    rule_index: int,
    true_label: int,
    prior: _BoundedPrior,
) -> float:
    vote_counts = [
        (votes[rule_index], n_rows)
        for votes, n_rows in counts.items()
        if votes[rule_index] != ABSTAIN
    ]
    n_correct = sum(n_rows for vote, n_rows in vote_counts if vote == true_label)
    return prior.estimate(n_correct, sum(n_rows for _, n_rows in vote_counts))


def _em_step(model: LabelModel, counts: Mapping[Votes, int]) -> LabelModel:
    """Run one expectation-maximisation iteration."""
    log_ratios = model.evidence()
    rule_indices = range(len(log_ratios))
    good_counts, bad_counts = {}, {}
    for votes, n_rows in counts.items():
        log_odds = model.prior_log_odds() + sum(
            log_ratios[i][votes[i]] for i in rule_indices
        )
        good_counts[votes] = n_rows / (1 + math.exp(-log_odds))
        bad_counts[votes] = n_rows - good_counts[votes]
    return LabelModel(
        _GOOD_CLASS_PRIOR.estimate(sum(good_counts.values()), sum(counts.values())),
        [
            _estimate_accuracy(good_counts, i, GOOD, _GOOD_ACCURACY_PRIOR)
            for i in rule_indices
        ],
        [
            _estimate_accuracy(bad_counts, i, BAD, _BAD_ACCURACY_PRIOR)
            for i in rule_indices
        ],
    )


def fit_label_model(counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """Fit the model from the row count of each combination of votes.

    These counts are sufficient statistics, and there are at most ``3 ** n_rules`` of them.
    """
    sorted_counts = dict(sorted(counts.items()))
    model = LabelModel(
        _GOOD_CLASS_PRIOR.mean,
        [_GOOD_ACCURACY_PRIOR.mean] * n_rules,
        [_BAD_ACCURACY_PRIOR.mean] * n_rules,
    )
    for _ in range(_MAX_ITERATIONS):
        previous_model = model
        model = _em_step(model, sorted_counts)
        if model.distance(previous_model) < _TOLERANCE:
            break
    return model
