"""Distributed L-BFGS for losses summed over many rows, with one Spark job per evaluation.

Rows are packed into matrices once and cached on the executors. Several optimisers can share each
pass over the data. The constants and convergence criteria match those of Spark ML, so the
optimiser converges to the same model as Spark's estimators.
"""

import math
from collections import deque
from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import contextmanager
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row

MATRIX_ROWS = 6144
_ROWS_PER_TASK = 250_000
# Above this many tasks per core, scheduling balances the load without a shuffle.
_MIN_TASKS_PER_CORE = 3
# Above this many partitions, partial sums are combined on the executors with treeReduce.
_MAX_PARTIAL_SUMS = 256
_REMEMBERED_STEPS = 10
_REMEMBERED_LOSSES = 20
_TRIALS = 10
_TOLERANCE, _FLAT = 1e-6, 1e-8
# Strong Wolfe constants c1 (sufficient decrease) and c2 (curvature), relative to the initial slope.
_LEAST_GAIN, _MOST_SLOPE = 1e-4, 0.9

# Yields a point to evaluate, receives the array [loss, *gradient], and returns the best point.
Search = Generator[np.ndarray, np.ndarray, np.ndarray]


@contextmanager
def pack_matrices(
    rows: DataFrame,
    values: Column,
    count: int,
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Iterator[RDD]:
    """Pack the array column ``values`` of ``count`` rows into a cached RDD of matrices.

    Every matrix has ``MATRIX_ROWS`` rows, except possibly the last of each input partition. Nulls
    become NaN, and ``prepare`` is applied to each matrix before caching. With only a few large
    tasks, a straggler would delay every pass, so the matrices are then repartitioned evenly.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                {"rows": [len(matrix)], "matrix": [matrix.tobytes()]}
            )

        remainder = []
        for batch in filter(len, batches):
            flat = batch[0].flatten().to_numpy(zero_copy_only=False)
            matrix = np.vstack([*remainder, flat.reshape(len(batch), -1)])
            *full_chunks, last_chunk = np.split(
                matrix, range(MATRIX_ROWS, len(matrix), MATRIX_ROWS)
            )
            yield from map(to_record_batch, full_chunks)
            remainder = [last_chunk]
        yield from map(to_record_batch, remainder)

    def unpack(record: Row) -> np.ndarray:
        return prepare(np.frombuffer(record.matrix).reshape(record.rows, -1))

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(count / (num_cores * _ROWS_PER_TASK))
    packed_df = rows.select(values.alias("values")).mapInArrow(
        pack, "rows bigint, matrix binary"
    )
    if count > _ROWS_PER_TASK and num_partitions <= _MIN_TASKS_PER_CORE * num_cores:
        matrices = packed_df.repartition(num_partitions).rdd.map(unpack)
    else:
        matrices = packed_df.rdd.map(unpack).coalesce(num_partitions)
    try:
        yield matrices.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        matrices.unpersist()


def sum_over_matrices(
    matrices: RDD, map_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``map_fn`` to every matrix and sum the results."""
    terms = matrices.map(map_fn)
    return (
        terms.treeReduce(add)
        if terms.getNumPartitions() > _MAX_PARTIAL_SUMS
        else terms.reduce(add)
    )


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def _lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the descent direction by two-loop recursion. ``history`` is ordered newest first."""
    direction, alphas = -gradient, []
    for step, grad_delta in history:
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[0]
        direction = direction * (step @ grad_delta / (grad_delta @ grad_delta))
    for step, grad_delta in reversed(history):
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _cubic_interpolate(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic through two trials, clipped away from both endpoints."""
    span = right.length - left.length
    d1 = left.slope + right.slope + 3 * (left.loss - right.loss) / span
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - span * np.clip(fraction, 0.1, 0.9)


def _line_search(
    point: np.ndarray, direction: np.ndarray, start: _LineSearchTrial, step_size: float
):
    """Search from ``step_size`` for a trial meeting the strong Wolfe conditions, or return None."""
    low, high, trials_left = start, None, _TRIALS
    while trials_left and start.slope < 0:
        evaluation, trials_left = (yield point + step_size * direction), trials_left - 1
        trial = _LineSearchTrial(
            step_size, evaluation[0], evaluation[1:] @ direction, evaluation[1:]
        )
        if not np.isfinite(trial.loss):
            step_size /= 2
            continue
        was_unbracketed = high is None
        if (
            trial.loss > start.loss + _LEAST_GAIN * step_size * start.slope
            or trial.loss >= low.loss
        ):
            high = trial
        elif abs(trial.slope) <= -_MOST_SLOPE * start.slope:
            return trial
        elif trial.slope * (1 if was_unbracketed else high.length - low.length) >= 0:
            low, high = trial, low
        else:
            low = trial
        if high is None:
            step_size *= 1.5
        else:
            step_size = _cubic_interpolate(
                *sorted([low, high], key=lambda bound: bound.length)
            )
            trials_left = _TRIALS if was_unbracketed else trials_left
    return None


def search(point: np.ndarray, max_iter: int) -> Search:
    """Run L-BFGS from ``point`` until convergence, for at most ``max_iter`` iterations."""
    if not max_iter:
        return point
    initial_eval = yield point
    loss = initial_eval[0]
    gradient = initial_eval[1:]
    iteration = 0
    has_failed = False
    history = deque(maxlen=_REMEMBERED_STEPS)
    losses = deque([math.inf], _REMEMBERED_LOSSES)
    while (
        iteration < max_iter
        and max(losses) - loss > _TOLERANCE * initial_eval[0]
        and np.linalg.norm(gradient) > max(_TOLERANCE * loss, _FLAT)
    ):
        direction = _lbfgs_direction(gradient, history)
        start = _LineSearchTrial(0, loss, gradient @ direction, gradient)
        step_size = 1 if iteration else 1 / np.linalg.norm(direction)
        if trial := (yield from _line_search(point, direction, start, step_size)):
            step = trial.length * direction
            history.appendleft((step, trial.gradient - gradient))
            point = point + step
            loss = trial.loss
            gradient = trial.gradient
            iteration = iteration + 1
            losses.append(loss)
        elif has_failed:
            break
        else:
            history.clear()
        has_failed = trial is None
    return point


def minimise(
    searches: Sequence[Search], evaluate: Callable[[list[int], np.ndarray], np.ndarray]
) -> list[np.ndarray]:
    """Run the searches in lockstep and return their solutions.

    ``evaluate`` takes the indices and trial points of the unfinished searches and returns the loss
    and gradient at each point.
    """
    evaluations = dict.fromkeys(range(len(searches)))
    solutions = [None] * len(searches)
    while True:
        points = {}
        for index, evaluation in evaluations.items():
            try:
                points[index] = searches[index].send(evaluation)
            except StopIteration as stop:
                solutions[index] = stop.value
        if not points:
            return solutions
        evaluations = dict(
            zip(points, evaluate(list(points), np.array(list(points.values()))))
        )
