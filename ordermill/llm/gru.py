"""NumPy forward and backward passes for a single-output bidirectional GRU with attention pooling.

Inputs have shape (steps, windows, features). Internally, both directions are stacked into one array
of shape (direction, units, windows), so each step takes a few operations on long contiguous rows.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_features: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Matrix rows are ordered: reset gate, update gate, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * units, n_features),
        "recurrent": sample_normal(2, 3 * units, units),
        "gate_bias": np.zeros((2, 3 * units, 1), np.float32),
        "query": sample_normal(2 * units),
        "output": sample_normal(2 * units),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """Computes `logits` for a batch of windows. Masked steps leave the hidden state unchanged."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self.weights = weights
        self.units = units = weights["recurrent"].shape[-1]
        self.inputs = _stack_bidirectional(inputs)
        update_mask = _stack_bidirectional(mask)[:, :, None, :].astype(inputs.dtype)
        self.states = np.zeros(
            (len(inputs) + 1, 2, units, inputs.shape[1]), inputs.dtype
        )
        self.steps = []
        for step, state in enumerate(self.states[:-1]):
            input_proj = weights["input"] @ self.inputs[step].mT + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
            reset = gates[:, :units]
            update = gates[:, units:] * update_mask[step]
            candidate = np.tanh(
                input_proj[:, 2 * units :] + reset * hidden_proj[:, 2 * units :]
            )
            self.states[step + 1] = state + update * (candidate - state)
            self.steps.append((reset, update, candidate, hidden_proj[:, 2 * units :]))

        self.outputs = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        attn_scores = np.where(mask, weights["query"] @ self.outputs, -np.inf)
        self.attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.votes = weights["output"] @ self.outputs
        self.pooled = (self.attention * self.votes).sum(axis=0)
        self.logits = self.pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient from the logits and return weight and input gradients."""
        weights, units = self.weights, self.units
        d_step_logits = self.attention * d_logits
        d_attn_scores = d_step_logits * (self.votes - self.pooled)
        d_outputs = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["query"][:, None] * d_attn_scores[:, None]
        )
        d_states = np.stack([d_outputs[:, :units], d_outputs[::-1, units:]], axis=1)

        d_input_proj, d_hidden_proj, d_carry = [], [], 0
        for step in reversed(range(len(self.steps))):
            reset, update, candidate, hidden_proj = self.steps[step]
            d_state = d_states[step] + d_carry
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - self.states[step]) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_carry = (
                d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[-1]
            )
        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])

        d_inputs = d_input_proj.mT @ weights["input"]
        return {
            "input": (d_input_proj @ self.inputs).sum(axis=0),
            "recurrent": (d_hidden_proj @ self.states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "query": np.einsum("suw,sw->u", self.outputs, d_attn_scores),
            "output": np.einsum("suw,sw->u", self.outputs, d_step_logits),
            "bias": d_logits.sum(keepdims=True),
        }, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        """Apply one update, using a separate learning rate for each weight array."""
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            mean = self.means[name] / (1 - 0.9**self.steps)
            rms = np.sqrt(self.squares[name] / (1 - 0.99**self.steps))
            self.weights[name] -= learning_rates[name] * mean / (rms + 1e-5)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
