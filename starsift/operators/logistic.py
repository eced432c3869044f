"""Class-balanced, L2-regularised logistic regression on TF-IDF features, many models at once.

Each fit minimises  |w|^2 / 2 + C sum(v ln(1 + exp(-y (dot(w, x) + b)))),  where v is the row's
class weight. MLlib would scan the rows once per model and iteration. Here a single scan computes
the loss and gradient of every model in a grid search, and a tree aggregation sums the results.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from starsift.functions.arrow_text import to_numpy
from starsift.functions.descent import Descent, descend
from starsift.operators.training_sets import Features, TrainingSet

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000

# With the L2 penalty, the gradient norm bounds the distance to the optimal weights. A fit has
# converged once that norm is at most this fraction of the weight norm, plus an absolute tolerance.
_RELATIVE_ERROR = 5e-3
_ABSOLUTE_TOLERANCE = 1e-6

ROWS_PER_TASK = 200_000
_MIN_ROWS_PER_TASK = 3_000

# Fan-in of the tree aggregation: limits how many partial gradients are summed at each node.
_FAN_IN = 16

# Each model's weights followed by its intercept, keyed by (training set index, C index).
ModelVectors = dict[tuple[int, int], np.ndarray]


@dataclass(frozen=True)
class FitResult:
    """A fitted model, with `term`, `idf` and `weight` in `terms`, and its training metrics.

    `correct` counts correct predictions on the training rows, `correct_elsewhere` on held-out rows.
    """

    c_value: float
    terms: pa.Table
    intercept: float
    train_rows: int
    objective: float
    iterations: int
    converged: bool = True
    correct: int = 0
    correct_elsewhere: int = 0

    @property
    def penalty(self) -> float:
        return float(np.square(self.terms["weight"].to_numpy()).sum() / 2)

    @property
    def weighted_loss(self) -> float:
        return (self.objective - self.penalty) / self.c_value


def fit_models(
    texts: DataFrame, training_sets: Sequence[TrainingSet], c_values: Sequence[float]
) -> list[list[FitResult]]:
    """Fit a model for every training set and C value. Each set must contain both classes."""
    max_rows = max(s.rows for s in training_sets)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    task_count = max(
        math.ceil(max_rows / ROWS_PER_TASK),
        min(parallelism, max_rows // _MIN_ROWS_PER_TASK),
    )
    examples = texts.select("target", "fold", "term_ids", "counts").coalesce(task_count)
    model_keys = product(range(len(training_sets)), range(len(c_values)))
    optimizers = {
        (s, c): _init_optimizer(training_sets[s], c_values[c]) for s, c in model_keys
    }
    model_params = {key: next(optimizer) for key, optimizer in optimizers.items()}
    fits = {}

    for iteration in range(1, MAX_ITERATIONS + 1):
        for (s, c), stats in _aggregate_loss_stats(
            examples, task_count, training_sets, model_params
        ).items():
            params = model_params.pop((s, c))
            c_value = float(c_values[c])
            weights, (loss, train_correct, holdout_correct) = (
                params[:-1],
                stats[len(params) :],
            )
            objective = float(np.square(weights).sum() / 2 + c_value * loss)
            gradient = np.append(weights, 0) + c_value * stats[: len(params)]
            gradient_norm, weight_norm = (
                math.sqrt(np.square(vector).sum()) for vector in (gradient, weights)
            )
            converged = (
                gradient_norm <= _RELATIVE_ERROR * weight_norm + _ABSOLUTE_TOLERANCE
            )
            if converged or iteration == MAX_ITERATIONS:
                terms = training_sets[s].vocabulary.append_column(
                    "weight", pa.array(weights)
                )
                metrics = (
                    objective,
                    iteration,
                    converged,
                    int(train_correct),
                    int(holdout_correct),
                )
                fits[s, c] = FitResult(
                    c_value, terms, float(params[-1]), training_sets[s].rows, *metrics
                )
            else:
                model_params[s, c] = optimizers[s, c].send((objective, gradient))
        if not model_params:
            break
    if not all(fit.converged for fit in fits.values()):
        log.warning("Not all fits converged within %d iterations", MAX_ITERATIONS)
    return [
        [fits[s, c] for c in range(len(c_values))] for s in range(len(training_sets))
    ]


def with_fitted_margin(
    texts: DataFrame, fits_by_fold: Mapping[int, tuple[TrainingSet, FitResult]]
) -> DataFrame:
    """Filter to the given folds and add each row's `margin`, scored by the model for its fold."""

    @arrow_udf("double")
    def compute_margin(
        folds: pa.Array, term_ids: pa.Array, counts: pa.Array
    ) -> pa.Array:
        margins = np.zeros(len(folds))
        for fold, (training_set, fit) in fits_by_fold.items():
            fold_mask = to_numpy(folds) == fold
            features = training_set.features(
                term_ids.filter(fold_mask), counts.filter(fold_mask)
            )
            margins[fold_mask] = fit.intercept + features.times(
                fit.terms["weight"].to_numpy()
            )
        return pa.array(margins)

    fold_rows = texts.where(col("fold").isin(*fits_by_fold))
    return fold_rows.withColumn(
        "margin", compute_margin.asNondeterministic()("fold", "term_ids", "counts")
    )


def _init_optimizer(training_set: TrainingSet, c_value: float) -> Descent:
    # Rows have unit norm, so all terms together add as much curvature as the intercept alone.
    curvature = c_value * training_set.rows / 4
    feature_count = training_set.vocabulary.num_rows
    return descend(
        np.zeros(feature_count + 1),
        np.append(np.full(feature_count, 1 + curvature / 100), curvature),
    )


def _aggregate_loss_stats(
    examples: DataFrame,
    task_count: int,
    training_sets: Sequence[TrainingSet],
    model_params: ModelVectors,
) -> ModelVectors:
    """Return each model's loss gradient, loss, and correct counts on training and held-out rows."""
    active_sets = {s: training_sets[s].without_terms() for s, _ in model_params}

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {key: np.zeros(len(params) + 3) for key, params in model_params.items()}
        for batch in batches:
            targets = to_numpy(batch["target"])
            folds = to_numpy(batch["fold"])
            for s, training_set in active_sets.items():
                features = training_set.features(batch["term_ids"], batch["counts"])
                sample_weights = np.take(training_set.class_weights, targets)
                sample_weights *= np.isin(folds, training_set.folds)
                for key in (key for key in model_params if key[0] == s):
                    sums[key] += _compute_batch_loss_stats(
                        features, targets, sample_weights, model_params[key]
                    )
        rows = [(*key, total.tobytes()) for key, total in sums.items()]
        yield pa.record_batch(list(zip(*rows)), ["set_no", "c_no", "sums"])

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        key = partial_sums[:1].select(["set_no", "c_no"])
        return key.append_column("sums", [[_sum_in_order(partial_sums).tobytes()]])

    schema = "set_no bigint, c_no bigint, sums binary"
    partial_sums = examples.mapInArrow(compute_partial_sums, schema)
    # Tree-aggregate to one sum per model, so the collected result doesn't grow with the task count.
    while task_count > 1:
        task_count = math.ceil(task_count / _FAN_IN)
        branches = partial_sums.withColumn(
            "branch", pmod(xxhash64("sums"), lit(task_count))
        )
        partial_sums = branches.groupBy("set_no", "c_no", "branch").applyInArrow(
            merge_partial_sums, schema
        )
    table = partial_sums.toArrow()
    set_nos = table["set_no"].to_numpy()
    c_nos = table["c_no"].to_numpy()
    return {
        (s, c): _sum_in_order(table.filter((set_nos == s) & (c_nos == c)))
        for s, c in model_params
    }


def _compute_batch_loss_stats(
    features: Features,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    params: np.ndarray,
) -> np.ndarray:
    margins = params[-1] + features.times(params)
    residuals = sample_weights * ((1 + np.tanh(margins / 2)) / 2 - targets)
    loss = (sample_weights * np.logaddexp(0, (1 - 2 * targets) * margins)).sum()
    correct_counts = np.bincount(sample_weights == 0, (margins > 0) == targets, 2)
    return np.append(
        features.weighted_sum(residuals), [residuals.sum(), loss, *correct_counts]
    )


def _sum_in_order(partial_sums: pa.Table) -> np.ndarray:
    """Add the partial sums in a fixed order, so floating-point results are reproducible."""
    return sum(map(np.frombuffer, sorted(partial_sums["sums"].to_pylist())))
