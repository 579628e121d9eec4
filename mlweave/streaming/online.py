"""Update rules of the online learners, one batch at a time.

Weights and centres are model-sized NumPy arrays.  Points stay with the executors
as NumPy blocks, from which an update needs nothing but model-sized sums over its
batch.  Neighbouring small batches share a partition, whose task learns them in
turn; a batch over several partitions is summed by a job for every pass.

Gradient update (linear and logistic), for t = 1..iterations::

    eta = step / sqrt(t)
    g = mean over the batch of r * x     r = w.x - y, or sigmoid(w.x) - y
    w <- w * (1 - eta * reg) - eta * g
    stop after t >= 2 when |w_new - w| < tol * max(|w_new|, 1)

For squared loss the mean gradient is (X'X w - X'y) / m, so one pass for the
batch's sufficient statistics serves all steps.  For logistic loss each step
needs a pass.

K-means update, with decay a, centre weight n and m new points summing to
s: n' = a n + m and c' = (a n c + s) / n'.  When the lightest centre falls
below 1e-8 of the heaviest, the heaviest is split in two.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlweave.functions.draws import standard_normal

#: Points that a partition of whole batches holds at most.
RUN_POINTS = 1 << 18

#: A model-sized array of a block of points, and its sum over a batch.
Summed = Callable[[np.ndarray], np.ndarray]
Total = Callable[[Summed], np.ndarray]


@dataclass(frozen=True)
class SGDConfig:
    width: int
    loss: str = "squared"        # or "logistic"
    step: float = 0.1
    iterations: int = 10
    reg: float = 0.0
    tol: float = 1e-3

    def initial(self) -> np.ndarray:
        return np.zeros(self.width)


def _stopped(w_new: np.ndarray, w: np.ndarray, tol: float) -> bool:
    return float(np.linalg.norm(w_new - w)) < tol * max(float(np.linalg.norm(w_new)), 1.0)


def steps_from_statistics(w: np.ndarray, m: int, xtx: np.ndarray, xty: np.ndarray,
                          cfg: SGDConfig) -> np.ndarray:
    """Gradient steps of squared loss given m, X'X and X'y of a batch."""
    if m <= 0:
        return w
    w = np.asarray(w, dtype=float)
    for t in range(1, cfg.iterations + 1):
        eta = cfg.step / math.sqrt(t)
        g = (xtx @ w - xty) / m
        w_new = w * (1.0 - eta * cfg.reg) - eta * g
        done = t >= 2 and _stopped(w_new, w, cfg.tol)
        w = w_new
        if done:
            break
    return w


def constants(values, type_: str = "array<double>") -> str:
    """A model-sized array as one SQL literal; doubles keep every bit."""
    return f"from_json('{json.dumps(np.asarray(values, dtype=float).tolist())}', '{type_}')"


def dot(x: str, w: str) -> str:
    """SQL for the dot product of two arrays."""
    return f"aggregate(zip_with({x}, {w}, (a, b) -> a * b), 0D, (s, v) -> s + v)"


def sigmoid(margin: str) -> str:
    """SQL for the logistic function."""
    return f"1 / (1 + exp(-{margin}))"


class BatchPoints:
    """Points (``batch``, a number, ``values``, maybe ``label``) that the executors
    keep as NumPy blocks, one row per point with the label last.

    A lost executor's blocks are read again from the table they came from."""

    def __init__(self, points: DataFrame):
        labels = ["label"] if "label" in points.columns else []

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                numbers = batch.column(0).to_numpy()
                rows = np.column_stack([batch.column(1).flatten().to_numpy().reshape(len(batch), -1),
                                        *(batch.column(c).to_numpy() for c in labels)])
                starts = np.flatnonzero(np.diff(numbers, prepend=-1))
                blocks = np.split(rows, starts[1:])
                yield pa.RecordBatch.from_arrays([pa.array(numbers[starts], pa.int64()), pa.array(list(map(len, blocks)), pa.int64()),
                                                  pa.array([b.tobytes() for b in blocks], pa.binary())], ["batch", "points", "block"])

        packed = points.select(F.col("batch").cast("long"), "values", *labels).mapInArrow(pack, "batch long, points long, block binary")
        self.blocks = (packed.rdd.map(lambda r: (r["batch"], np.frombuffer(r["block"]).reshape(r["points"], -1)))
                       .persist(StorageLevel.MEMORY_AND_DISK))

    def total(self, summed: Summed, parts: Sequence[int] | None = None) -> np.ndarray:
        """Sum of ``summed(block)`` over the partitions, or some, in their order."""

        def run(rows: Iterator[tuple[int, np.ndarray]]) -> Iterator[np.ndarray]:
            yield sum(summed(block) for _, block in rows)

        return sum(self.blocks.context.runJob(self.blocks, run, parts))

    def learn(self, part: int, batches: Sequence[int], model, learn: Callable, known: dict) -> list:
        """The model after each of the batches that one partition holds whole."""

        def run(rows: Iterator[tuple[int, np.ndarray]]) -> Iterator:
            held = {number: [block for _, block in blocks] for number, blocks in groupby(rows, itemgetter(0))}
            now = model
            for number in batches:
                if number in known:
                    now = known[number]
                elif number in held:
                    now = learn(lambda summed, blocks=held[number]: sum(map(summed, blocks)), now)
                yield now

        return self.blocks.context.runJob(self.blocks, run, [part])

    def release(self) -> None:
        self.blocks.unpersist()


def runs_of(sizes: Sequence[int], limit: int) -> list[tuple[range, range]]:
    """Batches, given their points, in runs of neighbours with up to ``limit``
    points together, and the partitions of each run: one, or several for a single
    batch that is larger."""
    runs, first, held, part = [], 0, 0, 0
    for number, size in enumerate([*sizes, limit + 1]):  # the last one closes the run before it
        if number > first and held + size > limit:
            parts = range(part, part + max(1, math.ceil(held / limit)))
            runs.append((range(first, number), parts))
            first, held, part = number, 0, parts.stop
        held += size
    return runs


def learn_in_order(points: DataFrame, batches: Sequence[tuple[str, int]], model, learn: Callable[[Total, object], object],
                   known: dict | None = None, limit: int = RUN_POINTS) -> Iterator[list]:
    """Learn batches, each a file name and its number of points, one after the
    other, and yield the models after them, a run of neighbours at a time.

    ``learn`` makes the next model from sums over a batch and the model before.
    ``known`` has the models after batches, by number, that are not learned again.
    ``points``: ``line_id, line, file_name, values``, maybe ``label``."""
    known = known or {}
    runs = runs_of([0 if number in known else size for number, (_, size) in enumerate(batches)], limit)
    places = [(batches[number][0], number, parts.start, len(parts)) for numbers, parts in runs
              for number in numbers if number not in known and batches[number][1]]
    if places:
        table = pa.table(dict(zip(["file_name", "batch", "part", "parts"], map(pa.array, zip(*places)))))
        placed = points.join(points.sparkSession.createDataFrame(table), "file_name")
        held = BatchPoints(placed.repartitionById(runs[-1][1].stop, F.expr("int(part + pmod(xxhash64(line_id, line), parts))"))
                           .sortWithinPartitions("batch", "line_id", "line"))
        held.blocks.count()  # all partitions at once, before they are needed in turn
    for numbers, parts in runs:
        if all(number in known or not batches[number][1] for number in numbers):
            models = [model := known.get(number, model) for number in numbers]
        elif len(parts) == 1:
            models = held.learn(parts.start, numbers, model, learn, {n: known[n] for n in numbers if n in known})
        else:
            models = [learn(lambda summed: held.total(summed, parts), model)]
        model = models[-1]
        yield models
    if places:
        held.release()


def sufficient_statistics(block: np.ndarray) -> np.ndarray:
    """X'X, X'y and y'y of rows whose label stands last, as one matrix with the
    number of rows below."""
    return np.vstack([block.T @ block, np.full(block.shape[1], len(block))])


def logistic_gradient(w: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """For the sum of (sigmoid(w.x) - y) x, and the number of points."""

    def summed(block: np.ndarray) -> np.ndarray:
        x, y = block[:, :-1], block[:, -1]
        probability = (1 + np.tanh(x @ w / 2)) / 2  # the logistic function, without overflow
        return np.append((probability - y) @ x, len(x))

    return summed


def update_batch(total: Total, w: np.ndarray, cfg: SGDConfig) -> np.ndarray:
    """New weights after one batch that has points."""
    if cfg.loss == "squared":
        found = total(sufficient_statistics)
        return steps_from_statistics(w, int(found[-1, 0]), found[:-2, :-1], found[:-2, -1], cfg)
    w = np.asarray(w, dtype=float)
    for t in range(1, cfg.iterations + 1):
        *g, m = total(logistic_gradient(w))
        eta = cfg.step / math.sqrt(t)
        w_new = w * (1.0 - eta * cfg.reg) - eta * np.array(g) / m
        done = t >= 2 and _stopped(w_new, w, cfg.tol)
        w = w_new
        if done:
            break
    return w


# ---------------------------------------------------------------- k-means

@dataclass(frozen=True)
class KMeansConfig:
    k: int = 3
    width: int = 3
    decay: float = 1.0
    seed: int = 5
    initial_weight: float = 0.0


def random_centres(spark, cfg: KMeansConfig) -> tuple[np.ndarray, np.ndarray]:
    """k seeded standard normal centres with the configured weight."""
    ids = spark.range(cfg.k * cfg.width).select(
        "id", standard_normal(cfg.seed, F.col("id")).alias("v")).orderBy("id").collect()
    c = np.array([r["v"] for r in ids]).reshape(cfg.k, cfg.width)
    return c, np.full(cfg.k, float(cfg.initial_weight))


def nearest(centres: str) -> str:
    """SQL for the index of the centre nearest to ``values``, ties to the
    lower index."""
    squares = "aggregate(zip_with(values, c, (a, b) -> (a - b) * (a - b)), 0D, (s, v) -> s + v)"
    distances = f"transform({centres}, c -> {squares})"
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def apply_kmeans_sums(centres: np.ndarray, weights: np.ndarray, counts: np.ndarray,
                      sums: np.ndarray, cfg: KMeansConfig) -> tuple[np.ndarray, np.ndarray]:
    """Move the centres by a batch's per-centre counts and sums."""
    centres = centres.copy()
    weights = weights.copy()
    a = cfg.decay
    for c in range(cfg.k):
        new_w = a * weights[c] + counts[c]
        if counts[c] > 0:
            centres[c] = (a * weights[c] * centres[c] + sums[c]) / new_w
        weights[c] = new_w
    heaviest, lightest = int(np.argmax(weights)), int(np.argmin(weights))
    if weights[lightest] < 1e-8 * weights[heaviest]:
        shared = (weights[heaviest] + weights[lightest]) / 2.0
        weights[heaviest] = weights[lightest] = shared
        base = centres[heaviest].copy()
        nudge = 1e-14 * np.maximum(np.abs(base), 1.0)
        centres[heaviest] = base + nudge
        centres[lightest] = base - nudge
    return centres, weights


def kmeans_update(total: Total, centres: np.ndarray, weights: np.ndarray,
                  cfg: KMeansConfig) -> tuple[np.ndarray, np.ndarray]:
    """Assign one batch's points to their nearest centres, ties to the lower
    index, and move each centre by the count and sum of its points."""

    def summed(block: np.ndarray) -> np.ndarray:
        near = ((block[:, None, :] - centres) ** 2).sum(axis=2).argmin(axis=1)
        member = (near == np.arange(cfg.k)[:, None]).astype(float)
        return np.column_stack([member @ block, member.sum(axis=1)])

    found = total(summed)
    return apply_kmeans_sums(centres, weights, found[:, -1], found[:, :-1], cfg)


def retrain_centres(points: DataFrame, centres: np.ndarray, rounds: int, tol: float) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Move ``centres`` to the means of their nearest points until none moves by
    more than ``tol``, for at most ``rounds`` rounds; one without points stays.

    Returns the centres, how many points are nearest to each, and the sum of
    squared distances to the nearest centre before and after."""
    held = BatchPoints(points.select(F.lit(0).alias("batch"), "values"))

    def nearest_sums(centres: np.ndarray) -> np.ndarray:
        """Per centre the sum, number and squared distances of its points."""

        def summed(block: np.ndarray) -> np.ndarray:
            distance = ((block[:, None, :] - centres) ** 2).sum(axis=2)
            member = (distance.argmin(axis=1) == np.arange(len(centres))[:, None]).astype(float)
            return np.column_stack([member @ block, member.sum(axis=1), member @ distance.min(axis=1)])

        return held.total(summed)

    found = nearest_sums(centres)
    before = float(found[:, -1].sum())
    for _ in range(rounds):
        last, count = centres, found[:, -2:-1]
        centres = np.where(count > 0, found[:, :-2] / np.maximum(count, 1), centres)
        found = nearest_sums(centres)
        if np.linalg.norm(centres - last, axis=1).max() <= tol:
            break
    held.release()
    return centres, found[:, -2], before, float(found[:, -1].sum())
