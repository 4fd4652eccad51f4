"""A log-bilinear next-class prediction model, trained with noise-contrastive estimation (NCE).

Each context class embedding is multiplied by a position-specific matrix, and the results are summed
into a predicted vector. A candidate's score is the dot product of its output embedding with that
vector, plus a bias (Mnih and Teh, "A fast and simple algorithm for training neural probabilistic
language models", 2012).

An *n-gram* is encoded as one base-``n_classes`` integer, with the target class as the last digit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
)

from answerlake.llm.texts import lengths_to_offsets, map_batches, run_bounds
from answerlake.storage import materialize

_MIN_SHARDS = 8
_NGRAMS_PER_SHARD = 2_500_000
_MAX_COMMON_NGRAMS = 10_000
_CONTEXTS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. In each of ``n_syncs`` rounds, shards run full epochs to ``min_steps``."""

    n_syncs: int = 5
    min_steps: int = 80
    batch_contexts: int = 1024
    noise_ratio: int = 25
    learning_rate: float = 0.02
    prior_precision: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model with all parameters stored in one flat vector."""

    n_classes: int
    n_context: int
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def untrained(cls, unigram: np.ndarray, n_context: int, dimensions: int, seed: int):
        """Initialise a model that predicts the ``unigram`` distribution for every context."""
        n_params = len(unigram) * (2 * dimensions + 1) + n_context * dimensions**2
        model = cls(len(unigram), n_context, dimensions, np.zeros(n_params, np.float32))
        input_emb, position_weights, _, bias = model.split(model.parameters)
        input_emb[:] = np.random.default_rng(seed).normal(0, 0.2, input_emb.shape)
        position_weights[:] = np.tile(np.eye(dimensions), (n_context, 1))
        bias[:] = np.log(unigram)
        return model

    def with_parameters(self, parameters: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of ``parameters``."""
        return LogBilinear(
            self.n_classes, self.n_context, self.dimensions, parameters.astype("f4")
        )

    def split(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position weights, output embeddings and biases."""
        row_counts = [self.n_classes, self.n_context * self.dimensions, self.n_classes]
        *matrices, bias = np.split(vector, self.dimensions * np.cumsum(row_counts))
        return [*(matrix.reshape(-1, self.dimensions) for matrix in matrices), bias]

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each n-gram's target class under a full softmax."""
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        contexts, targets = np.divmod(unique_ngrams, self.n_classes)
        bounds = run_bounds(contexts)
        log_probs = np.empty(len(unique_ngrams))
        for start in range(0, len(bounds) - 1, _CONTEXTS_PER_PRODUCT):
            batch_bounds = bounds[start : start + _CONTEXTS_PER_PRODUCT + 1]
            scores = self._forward(contexts[batch_bounds[:-1]])[-1]
            scores -= scores.max(axis=1, keepdims=True)
            log_sum_exp = np.log(np.exp(scores).sum(axis=1))
            rows = np.repeat(np.arange(len(batch_bounds) - 1), np.diff(batch_bounds))
            batch_slice = slice(batch_bounds[0], batch_bounds[-1])
            log_probs[batch_slice] = (
                scores[rows, targets[batch_slice]] - log_sum_exp[rows]
            )
        return log_probs[inverse]

    def gradient(
        self,
        contexts: np.ndarray,
        data: np.ndarray,
        noise: np.ndarray,
        offset: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the NCE loss, the logistic loss of classifying data versus noise.

        ``data`` and ``noise`` hold the observed and sampled frequency of each class per context.
        ``offset`` is the log of the expected number of noise samples of a class per data token.
        """
        _, position_weights, output_emb, _ = self.split(self.parameters)
        classes, context_emb, predicted, scores = self._forward(contexts)
        data_prob = 0.5 + 0.5 * np.tanh(0.5 * (scores - offset))
        d_scores = data_prob * (data + noise) - data
        d_predicted = d_scores @ output_emb
        gradient = np.zeros_like(self.parameters)
        d_input_emb, d_position_weights, d_output_emb, d_bias = self.split(gradient)
        np.add.at(
            d_input_emb,
            classes.ravel(),
            (d_predicted @ position_weights.T).reshape(-1, self.dimensions),
        )
        d_position_weights[:] = context_emb.T @ d_predicted
        d_output_emb[:] = d_scores.T @ predicted
        d_bias[:] = d_scores.sum(axis=0)
        return gradient

    def _forward(self, contexts: np.ndarray) -> tuple[np.ndarray, ...]:
        input_emb, position_weights, output_emb, bias = self.split(self.parameters)
        classes = (
            contexts[:, None]
            // self.n_classes ** np.arange(self.n_context)
            % self.n_classes
        )
        context_emb = input_emb[classes].reshape(len(contexts), -1)
        predicted = context_emb @ position_weights
        return classes, context_emb, predicted, predicted @ output_emb.T + bias


def train(
    model: LogBilinear, counts_df: DataFrame, n_tokens: int, config: TrainingConfig
) -> LogBilinear:
    """Fit a model to ``ngram`` and ``count`` rows, using its biases as the noise distribution.

    The loss depends on the corpus only through these counts, so training covers every token while
    its cost scales with the distinct n-grams. These are hash-partitioned into shards of bounded
    size; frequent ones are split across all shards to keep each representative of the corpus. Each
    shard trains its own model replica, and Spark averages the replicas after each round.
    """
    max_ngrams = min(model.n_classes ** (model.n_context + 1), n_tokens)
    n_shards = max(_MIN_SHARDS, max_ngrams // _NGRAMS_PER_SHARD + 1)
    shard_ids = when(
        col("count") >= max(n_shards, n_tokens / _MAX_COMMON_NGRAMS),
        sequence(lit(0), lit(n_shards - 1)),
    ).otherwise(array(pmod(F.hash("ngram"), lit(n_shards))))
    shards_df = materialize(
        counts_df.groupBy("ngram")
        .agg(F.sum("count").alias("count"))
        .select("ngram", explode(shard_ids), col("count") / size(shard_ids))
        .toDF("ngram", "shard", "count")
        .groupBy("shard")
        .agg(
            collect_list("ngram").alias("ngrams"), collect_list("count").alias("counts")
        )
    )
    log_noise = model.split(model.parameters)[-1].astype(float)
    for sync_round in range(config.n_syncs):
        model = _train_and_average_replicas(
            model, shards_df, log_noise, n_tokens, config, sync_round
        )
    return model


def _train_and_average_replicas(
    model: LogBilinear,
    shards_df: DataFrame,
    log_noise: np.ndarray,
    n_tokens: int,
    config: TrainingConfig,
    sync_round: int,
) -> LogBilinear:
    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for shard_id, ngrams, counts in zip(*batch.columns):
                ngrams = ngrams.values.to_numpy()
                weights = counts.values.to_numpy() / n_tokens
                rng = np.random.default_rng([config.seed, sync_round, shard_id.as_py()])
                minibatches = _iter_minibatches(
                    model.n_classes, ngrams, weights, config, rng
                )
                lr = config.learning_rate * (1 - sync_round / config.n_syncs)
                weight_decay = config.prior_precision / n_tokens
                params = _run_adam(
                    model,
                    minibatches,
                    log_noise,
                    config.noise_ratio,
                    lr,
                    weight_decay,
                    rng,
                )
                yield [
                    np.arange(len(params)),
                    weights.sum() * (params - model.parameters),
                ]

    deltas_df = map_batches(shards_df, train_replicas, "parameter LONG, move DOUBLE")
    indices, deltas = deltas_df.groupBy("parameter").sum("move").toArrow().columns
    parameters = model.parameters.copy()
    parameters[indices.to_numpy()] += deltas.to_numpy()
    return model.with_parameters(parameters)


def _iter_minibatches(
    n_classes: int,
    ngrams: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield contexts and target weights in full epochs. Weights sum to 1 per batch on average."""
    order = ngrams.argsort()
    contexts, targets = np.divmod(ngrams[order], n_classes)
    bounds = run_bounds(contexts)
    n_batches = (len(bounds) - 2) // config.batch_contexts + 1
    weights = weights[order] * n_batches / weights.sum()
    for _ in range(0, config.min_steps, n_batches):
        for batch_idx in np.array_split(rng.permutation(len(bounds) - 1), n_batches):
            lengths = bounds[batch_idx + 1] - bounds[batch_idx]
            rows = np.repeat(np.arange(len(batch_idx)), lengths)
            ngram_idx = (
                np.arange(len(rows))
                + (bounds[batch_idx] - lengths_to_offsets(lengths)[:-1])[rows]
            )
            data = np.zeros((len(batch_idx), n_classes), np.float32)
            data[rows, targets[ngram_idx]] = weights[ngram_idx]
            yield contexts[bounds[batch_idx]], data


def _run_adam(
    model: LogBilinear,
    minibatches: Iterator[tuple[np.ndarray, np.ndarray]],
    log_noise: np.ndarray,
    noise_ratio: int,
    lr: float,
    weight_decay: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run Adam on a copy of the parameters. All contexts in a batch share the noise samples."""
    model = model.with_parameters(model.parameters)
    unigram = np.exp(log_noise - np.logaddexp.reduce(log_noise))
    offset = np.log(noise_ratio * unigram).astype(np.float32)
    exp_avg, exp_avg_sq = 0.0, 0.0
    for step, (contexts, data) in enumerate(minibatches, 1):
        noise_freqs = rng.multinomial(noise_ratio * len(contexts), unigram) / len(
            contexts
        )
        noise = np.outer(data.sum(axis=1), noise_freqs.astype(np.float32))
        gradient = model.gradient(contexts, data, noise, offset)
        gradient[: -model.n_classes] += (
            weight_decay * model.parameters[: -model.n_classes]
        )
        exp_avg = 0.9 * exp_avg + 0.1 * gradient
        exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * gradient**2
        denominator = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6
        model.parameters[:] -= lr * exp_avg / (1 - 0.9**step) / denominator
    return model.parameters
