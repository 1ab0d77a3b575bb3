"""Train the language model on the full corpus by iterative parameter mixing (McDonald et al., 2010).

Texts are hash-partitioned into shards of bounded size. Each shard in a round starts from the
current weights and runs truncated backpropagation in its own task; Spark then averages the weight
deltas. Rounds grow geometrically, so the number of rounds is logarithmic in the corpus size.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, xxhash64

from reelrank.functions.shards import shard
from reelrank.limits import partitions_for, parts_needed
from reelrank.llm.arrays import slice_by_bytes
from reelrank.llm.columns import sanitized_text
from reelrank.llm.language_model.network import Network
from reelrank.llm.language_model.vocabulary import (
    TOKEN_SLICE_BYTES,
    Vocabulary,
    count_tokens,
    split_tokens,
)
from reelrank.sources.scratch import materialize, materialize_partitions, scratch_scope

_ROUND_GROWTH = 6

# Sum weight deltas as fixed-point integers so the result is independent of aggregation order.
_FIXED_POINT = 2.0**24

# Adam optimiser hyperparameters: beta1, beta2 and epsilon.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_GUARD = 1e-4


@dataclass(frozen=True)
class ModelSettings:
    """Model architecture and training hyperparameters.

    Attributes:
        width: Dimension of the recurrent hidden state and the symbol embeddings.
        shortlist: Number of tokens with a dedicated symbol.
        groups: Number of symbols shared by the remaining words.
        classes: Maximum number of classes in the output softmax.
        common_words: Number of words whose counts are sent to every task. Only affects performance.
        window: Number of time steps in truncated backpropagation.
        shard_tokens: Average number of training tokens per task.
        shard_updates: Number of optimiser steps per shard.
        learning_rate: Initial Adam learning rate for each shard; decays linearly to 0.
        seed: Random seed. The same seed and texts give the same model regardless of partitioning.
    """

    width: int = 16
    shortlist: int = 1024
    groups: int = 256
    classes: int = 24
    common_words: int = 1 << 17
    window: int = 16
    shard_tokens: int = 1_000_000
    shard_updates: int = 150
    learning_rate: float = 0.03
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shortlist < 1
            or self.groups < 1
            or self.shortlist + self.groups > 1 << 16
        ):
            raise ValueError(
                "shortlist and groups must be positive and at most 65,536 together"
            )


@dataclass(frozen=True)
class LanguageModel:
    """The full token ``counts`` table, a bounded-size vocabulary, and the trained network."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: Network
    settings: ModelSettings

    @classmethod
    def of_counts(cls, counts: DataFrame, settings: ModelSettings) -> LanguageModel:
        """Initialise an untrained model from token counts."""
        vocabulary = Vocabulary.of(
            counts, settings.shortlist, settings.groups, settings.common_words
        )
        network = Network.untrained(
            vocabulary.masses, settings.classes, settings.width, settings.seed
        )
        return cls(counts, vocabulary, network, settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by ``save``."""
        saved = spark.read.parquet(f"{folder}/network").first().asDict()
        weights = np.frombuffer(saved.pop("weights"), np.float32)
        model = cls.of_counts(
            spark.read.parquet(f"{folder}/counts"), ModelSettings(**saved)
        )
        return replace(model, network=model.network.with_weights(weights))

    def save(self, folder: str) -> None:
        """Write the model to a new folder. An unsaved model is lost when the application ends."""
        self.counts.write.parquet(f"{folder}/counts")
        row = {**asdict(self.settings), "weights": self.network.weights.tobytes()}
        network_df = self.counts.sparkSession.createDataFrame(
            pa.Table.from_pylist([row])
        )
        network_df.write.parquet(f"{folder}/network")


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a language model on the ``text`` column.

    Token counts include duplicate texts, but the network is trained on deduplicated texts. Empty
    input gives a uniform distribution over symbols.
    """
    model = LanguageModel.of_counts(
        materialize(count_tokens(docs), "token-counts"), settings
    )
    with scratch_scope(docs.sparkSession):
        for texts, num_shards in _build_rounds(docs, model.vocabulary, settings):
            model = replace(
                model, network=_train_round(model.network, texts, num_shards, settings)
            )
    return model


def _build_rounds(
    docs: DataFrame, vocabulary: Vocabulary, settings: ModelSettings
) -> list[tuple[DataFrame, int]]:
    """Return each round's encoded texts (``shard``, ``lot``, ``symbols``) and shard count."""
    num_shards = parts_needed(vocabulary.tokens, settings.shard_tokens)
    round_ends = [1]
    while round_ends[-1] < num_shards:
        round_ends.append(min(round_ends[-1] * _ROUND_GROWTH, num_shards))

    def encode(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, TOKEN_SLICE_BYTES)
        return pa.concat_arrays([_encode_texts(chunk, vocabulary) for chunk in chunks])

    encoded = docs.select(
        arrow_udf(encode, "binary")(sanitized_text()).alias("symbols")
    ).distinct()
    sharded = (
        encoded.withColumn("lot", xxhash64(lit(settings.seed), "symbols"))
        .withColumn("shard", shard("lot", num_shards))
        .withColumn(
            "turn", sum((col("shard") >= end).cast("int") for end in round_ends)
        )
    )
    rounds = materialize_partitions(
        sharded, "turn", [*map(str, range(len(round_ends)))], "training-texts"
    )
    return list(zip(rounds, np.diff([0, *round_ends]).tolist()))


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    tokens = split_tokens(texts)
    symbols = vocabulary.look_up(tokens.distinct)[0][tokens.ids]
    return pa.array(
        [sequence.tobytes() for sequence in np.split(symbols, tokens.offsets[1:-1])]
    )


def _train_round(
    network: Network, texts: DataFrame, num_shards: int, settings: ModelSettings
) -> Network:
    """Train each shard independently and return the network updated by the mean weight delta."""

    def compute_weight_delta(rows: pa.Table) -> pa.Table:
        symbols = np.frombuffer(
            b"".join(rows.sort_by("lot")["symbols"].to_pylist()), np.uint16
        )
        delta = (
            _train_shard(network, symbols, settings).weights - network.weights
        ) * _FIXED_POINT
        return pa.table(
            {"entry": np.arange(len(delta)), "change": delta.astype(np.int64)}
        )

    deltas = (
        texts.repartitionById(partitions_for(texts.sparkSession, num_shards), "shard")
        .groupBy("shard")
        .applyInArrow(compute_weight_delta, "entry bigint, change bigint")
    )
    mean_expr = F.sum("change") / count("*") / _FIXED_POINT
    mean_deltas = deltas.groupBy("entry").agg(mean_expr.alias("mean")).toArrow()
    weights = network.weights.copy()
    weights[mean_deltas["entry"].to_numpy()] += mean_deltas["mean"].to_numpy()
    return network.with_weights(weights)


def _train_shard(
    initial_network: Network, symbols: np.ndarray, settings: ModelSettings
) -> Network:
    """Train a copy of the network with Adam for one epoch over the concatenated sequences."""
    network = initial_network.with_weights(initial_network.weights.copy())
    num_lanes = parts_needed(len(symbols), settings.window * settings.shard_updates)
    # np.resize pads the last lane by wrapping around to the start of the first.
    lanes = np.resize(
        symbols, (num_lanes, parts_needed(len(symbols), num_lanes))
    ).T.copy()
    num_steps = parts_needed(len(lanes), settings.window)
    first_moment = np.zeros_like(network.weights)
    second_moment = np.zeros_like(network.weights)
    for step, gradient in enumerate(network.gradients(lanes, settings.window)):
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
        bias_correction = (1 - _SQUARE_DECAY ** (step + 1)) ** 0.5 / (
            1 - _MEAN_DECAY ** (step + 1)
        )
        step_size = settings.learning_rate * (1 - step / num_steps) * bias_correction
        network.weights -= step_size * first_moment / (np.sqrt(second_moment) + _GUARD)
    return network
