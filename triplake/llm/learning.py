"""Activation functions and an optimiser shared by this package's small NumPy models."""

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert `logits` to probabilities along `axis`."""
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates `parameters` in place."""

    def __init__(self, parameters: Parameters, rate: float):
        self.parameters = parameters
        self.rate = rate
        self.steps = 0
        self.means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self.squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        """Update the parameters that have a gradient."""
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self.parameters[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
