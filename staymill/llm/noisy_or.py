"""Noisy-OR multiple-instance learning: a bag is positive if any of its instances is.

Each instance's probability of being positive is a logistic function of its features, and a bag is negative
only if all its instances are. A *leak* term accounts for positive bags that no instance explains, so that
they are not attributed to bag size. See Viola, Platt and Zhang, "Multiple instance boosting for object
detection" (2005), for the likelihood.
"""

from typing import NamedTuple

import numpy as np

_STEPS = 300
_STEP_SIZE = 1.0
# The bias starts high enough for every instance to contribute to its bag's prediction. It is annealed until
# even 100,000 featureless instances do not make a bag positive.
_FIRST_BIAS, _FINAL_BIAS = -5.0, -14.0
_TRUSTED_LOGIT = 3.0


class Bags(NamedTuple):
    """Sparse bags with instance counts `sizes`. Only instances with features are stored, each with its bag index.

    Features are in coordinate (COO) format: stored instance `instances[i]` has feature `features[i]`.
    """

    sizes: np.ndarray
    bag_of_instance: np.ndarray
    instances: np.ndarray
    features: np.ndarray

    @property
    def n_unlisted(self) -> np.ndarray:
        return self.sizes - np.bincount(self.bag_of_instance, minlength=len(self.sizes))

    def without_twins(self) -> "Bags":
        """Deduplicate features that occur in exactly the same instances, keeping the lowest feature index."""
        feature_by_instances: dict[bytes, int] = {}
        order = np.argsort(self.features, kind="stable")
        features, starts = np.unique(self.features[order], return_index=True)
        for feature, instances in zip(
            features, np.split(self.instances[order], starts[1:])
        ):
            feature_by_instances.setdefault(instances.tobytes(), feature)
        keep_mask = np.isin(self.features, list(feature_by_instances.values()))
        return self._replace(
            instances=self.instances[keep_mask], features=self.features[keep_mask]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class NoisyOr(NamedTuple):
    weights: np.ndarray
    bias: float
    leak: float

    def instance_logits(self, bags: Bags) -> np.ndarray:
        return self.bias + np.bincount(
            bags.instances, self.weights[bags.features], len(bags.bag_of_instance)
        )

    def hazards(self, bags: Bags, logits: np.ndarray) -> np.ndarray:
        """Return `-log P(bag is negative)` for each bag."""
        listed_hazards = np.bincount(
            bags.bag_of_instance, np.logaddexp(0, logits), len(bags.sizes)
        )
        return (
            listed_hazards
            + bags.n_unlisted * np.logaddexp(0, self.bias)
            + np.logaddexp(0, self.leak)
        )

    def bag_probabilities(self, bags: Bags) -> np.ndarray:
        return -np.expm1(-self.hazards(bags, self.instance_logits(bags)))


def _gradient(
    model: NoisyOr, bags: Bags, labels: np.ndarray, bag_weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the weights, bias and leak."""
    logits = model.instance_logits(bags)
    hazard_grad = bag_weights * np.where(
        labels, -1 / np.expm1(np.minimum(model.hazards(bags, logits), 50)), 1
    )
    logit_grad = hazard_grad[bags.bag_of_instance] * sigmoid(logits)
    weight_grad = np.bincount(
        bags.features, logit_grad[bags.instances], len(model.weights)
    )
    bias_grad = logit_grad.sum() + hazard_grad @ bags.n_unlisted * sigmoid(model.bias)
    return np.append(weight_grad, [bias_grad, hazard_grad.sum() * sigmoid(model.leak)])


def fit_noisy_or(
    bags: Bags, labels: np.ndarray, bag_weights: np.ndarray, penalties: np.ndarray
) -> NoisyOr:
    """Maximise the weighted log-likelihood of the bag labels with a per-feature L1 penalty.

    The penalty keeps only features that explain several bags, which lets the model identify the instance
    that makes a bag positive. An unpenalised feature is trusted: its weight starts high enough to make a bag
    positive and stays so unless the labels contradict it, even if other features could explain the same bags.
    Uses proximal gradient descent, with step sizes scaled by recent gradient magnitudes.
    """
    is_trusted = (penalties == 0) & np.isin(np.arange(len(penalties)), bags.features)
    parameters = np.append(
        np.where(is_trusted, _TRUSTED_LOGIT - _FINAL_BIAS, 0), [_FIRST_BIAS] * 2
    )
    penalties = np.append(penalties, [0.0, 0.0])
    max_squared_grad = np.zeros_like(parameters)
    for step in range(_STEPS):
        gradient = _gradient(
            NoisyOr(parameters[:-2], *parameters[-2:]), bags, labels, bag_weights
        )
        max_squared_grad = np.maximum(0.9 * max_squared_grad, gradient**2)
        step_sizes = (
            _STEP_SIZE * (1 - step / _STEPS) / (np.sqrt(max_squared_grad) + 0.1)
        )
        updated = parameters - step_sizes * gradient
        parameters = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * penalties, 0
        )
        parameters[-2] = np.interp(step, [0, _STEPS / 2], [_FIRST_BIAS, _FINAL_BIAS])
    return NoisyOr(parameters[:-2], *parameters[-2:])
