"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window), and `mask` (step, window) marks the non-padding steps.
The batch (window) axis comes last so that every operation runs over long contiguous rows. Both
directions are computed together, stacked along an axis of length 2.

Within the GRU, only the gates have a bias. Zero inputs therefore leave the hidden states at zero,
so a sequence of out-of-vocabulary words is equivalent to an empty sequence.
"""

import numpy as np

from triplake.llm.learning import Parameters, sigmoid, softmax


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialise weights for `input_size` features and `hidden_size` units per direction."""

    def random_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": random_weights(2, 3 * hidden_size, input_size),
        "feedback": random_weights(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 2 * hidden_size, 1), np.float32),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": random_weights(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """Computes `logits` for a batch of windows, caching activations for `backward` if `training`."""

    def __init__(
        self,
        parameters: Parameters,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ):
        self._parameters = parameters
        hidden_size = parameters["feedback"].shape[-1]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._live = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        self._states = np.empty(
            (len(inputs), 2 * hidden_size, mask.shape[1]), inputs.dtype
        )
        self._tape = []

        state = np.zeros((2, hidden_size, mask.shape[1]), inputs.dtype)
        for step, (step_input, step_mask) in enumerate(zip(self._inputs, self._live)):
            x_proj = parameters["input"] @ step_input
            h_proj = parameters["feedback"] @ state
            gates = sigmoid(
                x_proj[:, hidden_size:]
                + h_proj[:, hidden_size:]
                + parameters["gate_bias"]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                x_proj[:, :hidden_size] + reset * h_proj[:, :hidden_size]
            )
            if training:
                self._tape.append(
                    (state, h_proj[:, :hidden_size], update, reset, candidate)
                )
            state = state + step_mask * update * (candidate - state)
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )

        # A fully padded window gets uniform attention over all-zero hidden states.
        scores = np.where(mask, parameters["attention"] @ self._states, -1e4)
        self._attention = softmax(scores, axis=0)
        self._pooled = np.einsum("tw,thw->hw", self._attention, self._states)
        self.logits = parameters["output"] @ self._pooled + parameters["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate `d_logits` and return the parameter and input gradients."""
        parameters = self._parameters
        states = self._states
        attention = self._attention
        hidden_size = parameters["feedback"].shape[-1]
        d_pooled = parameters["output"][:, None] * d_logits
        d_scores = attention * np.einsum("hw,thw->tw", d_pooled, states - self._pooled)
        d_states = attention[:, None] * d_pooled
        d_states += parameters["attention"][:, None] * d_scores[:, None]
        d_states = np.stack(
            [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
        )

        d_x_proj = np.empty(
            (len(states), 2, 3 * hidden_size, len(d_logits)), states.dtype
        )
        d_feedback = np.zeros_like(parameters["feedback"])
        d_state = 0
        for step in reversed(range(len(states))):
            prev_state, h_proj, update, reset, candidate = self._tape[step]
            d_state = d_state + d_states[step]
            d_gated = d_state * self._live[step] * update
            d_candidate = d_gated * (1 - candidate**2)
            d_update = d_gated * (candidate - prev_state) * (1 - update)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj[step] = np.concatenate([d_candidate, d_update, d_reset], axis=1)
            d_h_proj = np.concatenate([d_candidate * reset, d_update, d_reset], axis=1)
            d_feedback += d_h_proj @ prev_state.mT
            d_state = d_state - d_gated + parameters["feedback"].mT @ d_h_proj

        d_inputs = parameters["input"].mT @ d_x_proj
        gradients = {
            "input": (d_x_proj @ self._inputs.mT).sum(axis=0),
            "feedback": d_feedback,
            "gate_bias": d_x_proj.sum(axis=(0, 3))[:, hidden_size:, None],
            "attention": np.einsum("tw,thw->h", d_scores, states),
            "output": self._pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
