"""Task-side NumPy routines for dense networks: forward pass, gradients and Adam updates."""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Standard Adam defaults: beta1, beta2 and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7
# Small enough for a block's intermediate results to fit in the CPU cache.
BLOCK_ROWS = 384


def apply_in_blocks(
    compute: Callable[[np.ndarray], np.ndarray], inputs: np.ndarray
) -> np.ndarray:
    """Apply ``compute`` block by block and return one result row per input row.

    Blocks are zero-padded to a fixed size so floating-point rounding is the same for every row.
    """
    blocks = np.zeros(
        (math.ceil(len(inputs) / BLOCK_ROWS) or 1, BLOCK_ROWS, inputs.shape[1])
    )
    blocks.reshape(-1, inputs.shape[1])[: len(inputs)] = inputs
    return np.vstack([compute(block) for block in blocks])[: len(inputs)]


def inverse_or_zero(stddevs: np.ndarray) -> np.ndarray:
    """Return the standardisation factors ``1 / stddevs``, with 0 for constant features."""
    return np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs != 0)


def count_parameters(layer_sizes: Sequence[int]) -> int:
    """Count the weights and biases, given the layer sizes from input to output."""
    return sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layer_sizes))


def _unpack_layers(
    parameters: np.ndarray, layer_sizes: Sequence[int]
) -> Iterator[tuple]:
    """Yield each layer's weights and biases as views into the flat parameter array."""
    offset = 0
    for fan_in, fan_out in pairwise(layer_sizes):
        block = parameters[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        offset += block.size
        yield block[:-1], block[-1]


def init_parameters(layer_sizes: Sequence[int], rng: np.random.Generator) -> np.ndarray:
    """Initialise parameters with Glorot uniform weights and zero biases."""
    parameters = np.zeros(count_parameters(layer_sizes))
    for weights, _ in _unpack_layers(parameters, layer_sizes):
        weights[:] = rng.uniform(-1, 1, weights.shape) * np.sqrt(6 / sum(weights.shape))
    return parameters


def fold_centring_into_biases(
    parameters: np.ndarray, layer_sizes: Sequence[int], centre: np.ndarray
) -> np.ndarray:
    """Return parameters with the subtraction of ``centre`` folded into the first layer's biases."""
    folded = parameters.copy()
    weights, biases = next(_unpack_layers(folded, layer_sizes))
    biases -= centre @ weights
    return folded


def centred_gradient(
    grad: np.ndarray, layer_sizes: Sequence[int], centre: np.ndarray
) -> np.ndarray:
    """Map a gradient taken after ``fold_centring_into_biases`` back to the original parameters."""
    centred_grad = grad.copy()
    weight_grad, bias_grad = next(_unpack_layers(centred_grad, layer_sizes))
    weight_grad -= np.outer(centre, bias_grad)
    return centred_grad


def _forward_pass(
    layers: list[tuple], inputs: np.ndarray, dropout_masks: Sequence
) -> list[np.ndarray]:
    """Return the inputs, each hidden layer's activations after dropout, and log probabilities."""
    activations = [inputs]
    for (weights, biases), mask in zip(layers, dropout_masks):
        activations.append(np.maximum(activations[-1] @ weights + biases, 0) * mask)
    logits = activations[-1] @ layers[-1][0] + layers[-1][1]
    logits -= logits.max(axis=1, keepdims=True)
    return [*activations, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=0)
    return logits - np.log(np.exp(logits).sum(axis=0))


def log_probabilities(
    parameters: np.ndarray, layer_sizes: Sequence[int], inputs: np.ndarray
) -> np.ndarray:
    """Return log probabilities of shape (samples, classes), computed without dropout."""
    *hidden_layers, (output_weights, output_biases) = _unpack_layers(
        parameters, layer_sizes
    )
    # Use one column per sample so even narrow layers vectorise over long contiguous arrays.
    activations = inputs.T
    for weights, biases in hidden_layers:
        activations = weights.T @ activations
        activations += biases[:, None]
        np.maximum(activations, 0, out=activations)
    return _log_softmax(output_weights.T @ activations + output_biases[:, None]).T


def gradient(
    parameters: np.ndarray,
    layer_sizes: Sequence[int],
    inputs: np.ndarray,
    labels: np.ndarray,
    dropout_masks: Sequence,
) -> np.ndarray:
    """Backpropagate a batch's mean cross-entropy, using one dropout mask per hidden layer."""
    layers = list(_unpack_layers(parameters, layer_sizes))
    grad = np.empty_like(parameters)
    *activations, delta = _forward_pass(layers, inputs, dropout_masks)
    delta = np.exp(delta)
    delta[np.arange(len(labels)), labels] -= 1
    delta /= len(labels)
    for depth, (weight_grad, bias_grad) in reversed(
        list(enumerate(_unpack_layers(grad, layer_sizes)))
    ):
        weight_grad[:], bias_grad[:] = activations[depth].T @ delta, delta.sum(axis=0)
        if depth:
            delta = (
                delta
                @ layers[depth][0].T
                * (activations[depth] > 0)
                * dropout_masks[depth - 1]
            )
    return grad


def sigmoid_activations(
    parameters: np.ndarray, layer_sizes: Sequence[int], inputs: np.ndarray
) -> list[np.ndarray]:
    """Return the inputs, sigmoid activations and log probabilities, with one column per sample."""
    *hidden_layers, (output_weights, output_biases) = _unpack_layers(
        parameters, layer_sizes
    )
    activations = [inputs.T]
    with np.errstate(over="ignore"):
        for weights, biases in hidden_layers:
            output = -weights.T @ activations[-1]
            output -= biases[:, None]
            np.exp(output, out=output)
            output += 1
            activations.append(np.reciprocal(output, out=output))
    return [
        *activations,
        _log_softmax(output_weights.T @ activations[-1] + output_biases[:, None]),
    ]


def sigmoid_loss_and_gradient(
    parameters: np.ndarray,
    layer_sizes: Sequence[int],
    inputs: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Return the weighted sum of cross-entropies followed by its gradient, in one flat array."""
    layers = list(_unpack_layers(parameters, layer_sizes))
    result = np.empty(len(parameters) + 1)
    *activations, log_probs = sigmoid_activations(parameters, layer_sizes, inputs)
    true_class = labels, np.arange(len(labels))
    result[0] = -log_probs[true_class] @ sample_weights
    delta = np.exp(log_probs)
    delta[true_class] -= 1
    delta *= sample_weights
    for depth, (weight_grad, bias_grad) in reversed(
        list(enumerate(_unpack_layers(result[1:], layer_sizes)))
    ):
        weight_grad[:], bias_grad[:] = activations[depth] @ delta.T, delta.sum(axis=1)
        if depth:
            delta = layers[depth][0] @ delta
            delta *= activations[depth]
            delta *= np.subtract(1, activations[depth], out=activations[depth])
    return result


def adam_step(
    state: np.ndarray, grad: np.ndarray, step: int, learning_rate: float
) -> None:
    """Apply one Adam update in place.

    The rows of ``state`` are the parameters, first moment and second moment. ``step`` is 1-based.
    """
    parameters, first_moment, second_moment = state
    first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
    second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
    step_size = (
        learning_rate * (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
    )
    parameters -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
