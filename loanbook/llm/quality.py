"""Text quality classifier: a two-layer network over pooled random-indexing vectors, with temperature scaling."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrays import pack_binary, unpack_binary
from loanbook.llm.frames import join_with_defaults, text_digest, coerce_text
from loanbook.llm.random_indexing import WordVectors, pool_text_vectors
from loanbook.llm.training import bounded_sample
from loanbook.operators.changes import union_all
from loanbook.operators.partitioning import repartition_by_key
from loanbook.sources.files import has_min_input_bytes
from loanbook.sources.scratch import materialize_step

SAMPLE_ROWS = 10_000
HIDDEN_UNITS = 32
ONE_PASS_BYTES = 64 << 20

_PASSES = 3
_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAYS = (0.003, 0.03)
_FOLDS = 4
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, a ReLU hidden layer and a linear output. ``layers`` holds weights and biases."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def activations(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return each row's standardised inputs, hidden activations and logit."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(
            np.einsum("nf,fh->nh", inputs, hidden_weights) + hidden_bias, 0
        )
        return (
            inputs,
            hidden,
            np.einsum("nh,h->n", hidden, output_weights) + output_bias,
        )


@dataclass(frozen=True)
class QualityModel:
    """Word ``vectors``, a ``network`` over their pooled features, and the ``temperature`` that divides its logits."""

    vectors: WordVectors
    network: Network
    temperature: float


def fit_quality(
    labelled: DataFrame, vectors: WordVectors, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit the classifier on at most ``sample_rows`` distinct rows of ``text`` and ``label`` (0 or 1).

    Texts are pooled on the executors, so only small feature vectors are collected. The temperature (Guo et al.,
    ICML 2017) and the weight decay are selected by cross-validation. Rows with a null label are skipped.
    With no training rows, the model scores every text 0.5.
    """
    rows = labelled.select(coerce_text("text").alias("text"), "label").dropna()
    sample_df = repartition_by_key(
        bounded_sample(rows, F.lit(1), sample_rows, by=F.lit("all")), "text"
    )

    def pack_features(features: np.ndarray) -> pa.Array:
        return pack_binary(features, np.ones(len(features), np.int64))

    keyed = sample_df.select(
        F.struct(F.xxhash64("text", "label").alias("lot"), "label").alias("key"), "text"
    )
    sample = (
        pool_text_vectors(keyed, vectors, pack_features, "binary")
        .select("key.*", "value")
        .toArrow()
        .sort_by("lot")
    )
    features = unpack_binary(sample["value"], np.float64)[0].reshape(
        len(sample), vectors.n_features
    )
    labels = sample["label"].to_numpy().astype(np.float64)
    _, temperature, weight_decay = min(
        (*_calibrate_temperature(features, labels, weight_decay), weight_decay)
        for weight_decay in _WEIGHT_DECAYS
    )
    return QualityModel(
        vectors, _fit_network(features, labels, weight_decay), temperature
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    one_pass_bytes: int = ONE_PASS_BYTES,
) -> DataFrame:
    """Add a ``score`` column with each text's calibrated probability of label 1.

    Null and empty texts get all-zero features and are scored normally. Only the text column is read, so duplicate
    rows get identical scores and other columns are unconstrained. Empty input returns no rows.

    Tokens are staged in scratch storage while their vectors are fetched. Inputs whose files total at least
    ``one_pass_bytes`` are therefore scored in several passes, each freeing its scratch space for the next.
    """
    network = model.network
    temperature = model.temperature
    n_passes = _PASSES if has_min_input_bytes(documents, one_pass_bytes) else 1

    def predict_proba(features: np.ndarray) -> pa.Array:
        return pa.array(
            _sigmoid(network.activations(features)[2] / temperature).round(9)
        )

    def score_pass(pass_index: int) -> DataFrame:
        subset = documents.filter(
            F.pmod(F.xxhash64(coerce_text(text_col)), F.lit(n_passes)) == pass_index
        )
        keyed = subset.select(
            text_digest(text_col).alias("key"), coerce_text(text_col).alias("text")
        )
        return (
            pool_text_vectors(keyed, model.vectors, predict_proba, "double")
            .groupBy("key")
            .agg(F.min("value").alias("score"))
        )

    scores = union_all(
        materialize_step(documents.sparkSession, partial(score_pass, pass_index))
        for pass_index in range(n_passes)
    )
    return join_with_defaults(
        documents, text_digest(text_col), scores, score=F.lit(None)
    )


def _fit_network(
    features: np.ndarray, labels: np.ndarray, weight_decay: float
) -> Network:
    """Train the network with Adam, minimising cross-entropy loss with weight decay."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    params = [
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        *np.zeros((2, HIDDEN_UNITS)),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), params)
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, params)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs, hidden, logits = network.activations(features[batch])
        logit_grad = (_sigmoid(logits) - labels[batch]) / len(batch)
        hidden_grad = np.outer(logit_grad, params[2]) * (hidden > 0)
        gradients = [
            np.einsum("nf,nh->fh", inputs, hidden_grad),
            hidden_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(),
        ]
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            gradient = gradient + weight_decay * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _calibrate_temperature(
    features: np.ndarray, labels: np.ndarray, weight_decay: float
) -> tuple[float, float]:
    """Return ``(loss, temperature)`` for the temperature that minimises cross-entropy on out-of-fold logits."""
    folds = np.arange(len(labels)) % _FOLDS
    logits = np.zeros(len(labels))
    for fold in range(_FOLDS):
        held_out = folds == fold
        logits[held_out] = _fit_network(
            features[~held_out], labels[~held_out], weight_decay
        ).activations(features[held_out])[2]
    margins = np.where(labels == 1, logits, -logits)
    return min(
        (np.logaddexp(0, -margins / temperature).sum(), float(temperature))
        for temperature in _TEMPERATURES
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
