"""Score texts with a log-bilinear language model trained on the whole corpus.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. The network predicts an output
unit: either one of the most frequent tokens, or a class that groups the remaining tokens by suffix. Within a class, a
token's probability is proportional to its exact corpus count plus 0.5, and each class reserves 0.5 for unseen tokens.
The probabilities therefore sum to one over a vocabulary of any size, at a constant cost per token.

Token counts stay in a table. Only the most frequent tokens are broadcast; the rest are looked up with a join.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from statharbor.llm.batches import (
    CHUNK_BYTES,
    LOWERCASE_TABLE,
    HASH_MULTIPLIER,
    TokenizedTexts,
    lengths_to_offsets,
    segment_sums,
    rebatch_by_bytes,
)
from statharbor.llm.columns import text_bytes
from statharbor.llm.log_bilinear import Network, NetworkShape
from statharbor.operators.joins import salted_join
from statharbor.sources.workspace import materialize

SMOOTHING = 0.5
# The most frequent tokens get dedicated units. The rest are bucketed by suffix hash.
INPUT_TOKENS, OUTPUT_TOKENS = 4096, 256
ENDING_BYTES = 3
ENDING_BITS = 12
OUTPUT_CLASSES = 256
# Replica averaging points, in sixteenths of the corpus. Averaging early keeps the replicas' embeddings aligned.
AVERAGING_SCHEDULE = (0, 1, 4, 16)
# Together these bound the broadcast size.
BROADCAST_TOKENS = 250_000
MAX_BROADCAST_TOKEN_BYTES = 32

_STATE_BLOCKS = 64


def _suffix_hashes(tokens: pa.LargeBinaryArray) -> np.ndarray:
    """Return an `ENDING_BITS`-bit hash of each token's last `ENDING_BYTES` bytes."""
    lengths = pc.binary_length(tokens).to_numpy()
    data = np.concatenate(
        [np.zeros(ENDING_BYTES, np.uint8), np.frombuffer(tokens.buffers()[2], np.uint8)]
    )
    ends = lengths_to_offsets(lengths)[1:] + ENDING_BYTES
    hashes = np.zeros(len(tokens), np.uint64)
    for offset in range(1, ENDING_BYTES + 1):
        hashes = (hashes + data[ends - offset] * (lengths >= offset)) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - ENDING_BITS)).astype(np.int32)


@dataclass(frozen=True)
class Vocabulary:
    """The top `tokens` and their `counts`, most frequent first.

    `ending_units` maps each suffix hash to an output unit, and `mass` holds each unit's smoothed count.
    """

    tokens: pa.LargeBinaryArray
    counts: np.ndarray
    ending_units: np.ndarray
    mass: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        return self.mass / self.mass.sum()

    def ranks(self, distinct_tokens: pa.LargeBinaryArray) -> np.ndarray:
        """Return the frequency rank of each distinct token, or -1 if it is out of vocabulary.

        Arrow builds a hash table on every call, so the smaller array is used as the build side.
        """
        indices = pc.index_in(self.tokens, distinct_tokens).fill_null(-1).to_numpy()
        ranks = np.full(len(distinct_tokens), -1, np.int32)
        matched = np.flatnonzero(indices >= 0)
        ranks[indices[matched]] = matched
        return ranks


class _EncodedChunk:
    """A chunk of texts encoded as network contexts and targets. `rank` is each token's vocabulary index, or -1."""

    def __init__(self, texts: pa.Array, vocab: Vocabulary, shape: NetworkShape):
        words = TokenizedTexts(texts.to_pylist(), LOWERCASE_TABLE)
        self.tokens = words.array(end_marks=True)
        self.offsets = lengths_to_offsets(words.counts + 1)
        encoded = self.tokens.dictionary_encode()
        indices = encoded.indices.to_numpy()
        suffixes = _suffix_hashes(encoded.dictionary)
        rank = vocab.ranks(encoded.dictionary)
        self.rank = rank[indices]
        self.targets = np.where(
            (rank >= 0) & (rank < OUTPUT_TOKENS), rank, vocab.ending_units[suffixes]
        )[indices]
        inputs = np.where(
            (rank >= 0) & (rank < INPUT_TOKENS), rank, INPUT_TOKENS + suffixes
        )[indices]
        position = np.arange(len(indices)) - np.repeat(
            self.offsets[:-1], words.counts + 1
        )
        bos_id = shape.inputs - 1
        lagged_inputs = [
            np.where(position > lag, np.roll(inputs, lag + 1), bos_id)
            for lag in range(shape.context)
        ]
        self.contexts = np.column_stack(lagged_inputs)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the token `counts` table, the `total` and `distinct` token counts, and a fixed-size network."""

    counts: DataFrame
    total: int
    distinct: int
    lexicon: Broadcast
    shape: NetworkShape
    state: np.ndarray


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, 2 * CHUNK_BYTES):
            tokens, counts = (
                TokenizedTexts(chunk["text"].to_pylist(), LOWERCASE_TABLE)
                .array(end_marks=True)
                .value_counts()
                .flatten()
            )
            yield pa.record_batch(
                {
                    "token": tokens.cast(pa.binary()),
                    "ending": _suffix_hashes(tokens),
                    "count": counts,
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "token binary, ending int, count bigint"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _get_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent tokens.

    The cutoff comes from a histogram of a few hundred rows, which avoids sorting the full table.
    """
    candidates = counts.filter(length("token") <= MAX_BROADCAST_TOKEN_BYTES)
    candidates = candidates.withColumn("level", floor(8 * log2("count")))
    running_total = F.sum("count").over(Window.orderBy(desc("level")))
    levels = (
        candidates.groupBy("level")
        .count()
        .withColumn("tokens", running_total)
        .filter(col("tokens") <= limit)
    )
    top_tokens = (
        candidates.join(broadcast(levels), "level", "left_semi").drop("level").toArrow()
    )
    return top_tokens.sort_by([("count", "descending"), ("token", "ascending")])


def _build_vocabulary(top_tokens: pa.Table, suffix_stats: pa.Table) -> Vocabulary:
    """Give the top tokens dedicated output units, and assign suffixes to the rest round-robin by descending mass."""
    counts = top_tokens["count"].to_numpy()
    top_suffixes = top_tokens["ending"].to_numpy()[:OUTPUT_TOKENS]
    mass = np.zeros(OUTPUT_TOKENS + OUTPUT_CLASSES)
    suffix_mass = np.zeros(1 << ENDING_BITS)
    mass[: len(top_suffixes)], mass[OUTPUT_TOKENS:] = (
        counts[:OUTPUT_TOKENS] + SMOOTHING,
        SMOOTHING,
    )
    suffixes, totals, distinct = (
        suffix_stats[name].to_numpy() for name in ("ending", "total", "distinct")
    )
    suffix_mass[suffixes] = totals + SMOOTHING * distinct
    np.subtract.at(suffix_mass, top_suffixes, mass[: len(top_suffixes)])
    suffix_units = (
        OUTPUT_TOKENS
        + np.argsort(np.argsort(-suffix_mass, kind="stable")) % OUTPUT_CLASSES
    )
    np.add.at(mass, suffix_units, suffix_mass)
    tokens = top_tokens["token"].cast(pa.large_binary()).combine_chunks()
    return Vocabulary(tokens, counts, suffix_units.astype(np.int32), mass)


def _train_and_average(
    texts: DataFrame, vocab_bc: Broadcast, shape: NetworkShape, state: np.ndarray
) -> np.ndarray:
    """Train one replica per partition, then average them block-wise on the executors, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(**vocab_bc.value)
        replica = state.copy()
        n_tokens = 0
        network = Network(shape, replica, vocab.shares)
        for chunk in rebatch_by_bytes(batches):
            encoded = _EncodedChunk(chunk["text"], vocab, shape)
            n_tokens += len(encoded.targets)
            network.train(
                encoded.contexts, encoded.targets, np.random.default_rng(n_tokens)
            )
        if n_tokens:
            blocks = np.array_split(replica, _STATE_BLOCKS)
            yield pa.record_batch(
                {
                    "block": np.arange(len(blocks)),
                    "seen": [n_tokens] * len(blocks),
                    "values": blocks,
                }
            )

    def average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        weights = defaultdict(int)
        for batch in batches:
            for block, n_tokens, values in zip(
                batch["block"].to_pylist(), batch["seen"].to_pylist(), batch["values"]
            ):
                sums[block] += n_tokens * values.values.to_numpy().astype(np.float64)
                weights[block] += n_tokens
        for block, total in sums.items():
            yield pa.record_batch(
                {
                    "block": [block],
                    "values": [(total / weights[block]).astype(np.float32)],
                }
            )

    replicas = texts.mapInArrow(
        train_partition, "block bigint, seen bigint, values array<float>"
    )
    blocks = (
        replicas.repartition("block")
        .mapInArrow(average_blocks, "block bigint, values array<float>")
        .toArrow()
    )
    return (
        pc.list_flatten(blocks.sort_by("block")["values"]).to_numpy()
        if len(blocks)
        else state
    )


def train_language_model(
    docs: DataFrame,
    context_size: int = 3,
    dimensions: int = 16,
    broadcast_tokens: int = BROADCAST_TOKENS,
    text_column: str = "text",
) -> LanguageModel:
    """Count the tokens in `docs` and train the network for one epoch with noise-contrastive estimation.

    Null text is treated as empty, duplicate rows are each counted, and other columns are ignored. With empty input,
    every token is unseen. Training is deterministic given the same rows and partitioning.
    """
    texts = docs.select(text_bytes(text_column).alias("text"))
    counts = materialize(_count_tokens(texts), "token-counts")
    suffix_stats = (
        counts.groupBy("ending")
        .agg(F.sum("count").alias("total"), count("*").alias("distinct"))
        .toArrow()
    )
    vocab = _build_vocabulary(_get_top_tokens(counts, broadcast_tokens), suffix_stats)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vars(vocab))
    shape = NetworkShape(
        INPUT_TOKENS + (1 << ENDING_BITS) + 1, len(vocab.mass), context_size, dimensions
    )
    state = shape.initial_state()
    bucket = pmod(xxhash64("text"), lit(AVERAGING_SCHEDULE[-1]))
    for start, stop in pairwise(AVERAGING_SCHEDULE):
        state = _train_and_average(
            texts.filter(bucket.between(start, stop - 1)), vocab_bc, shape, state
        )
    total, distinct = (
        int(suffix_stats[name].to_numpy().sum()) for name in ("total", "distinct")
    )
    return LanguageModel(counts.drop("ending"), total, distinct, vocab_bc, shape, state)


def _score_with_vocabulary(
    texts: DataFrame, vocab_bc: Broadcast, shape: NetworkShape, state: np.ndarray
) -> DataFrame:
    """Compute partial scores per text, treating its `rare` tokens (not in the broadcast vocabulary) as unseen."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(**vocab_bc.value)
        network = Network(shape, state, vocab.shares)
        log_counts = np.log10(np.append(vocab.counts, 0) + SMOOTHING)
        log_mass = np.log10(np.maximum(vocab.mass, SMOOTHING))
        for chunk in rebatch_by_bytes(batches):
            encoded = _EncodedChunk(chunk["text"], vocab, shape)
            log_count = log_counts[encoded.rank]
            rare = np.flatnonzero(encoded.rank < 0)
            unit_log_prob = network.log10_probabilities(
                encoded.contexts, encoded.targets
            )
            rare_offsets = pa.array(np.searchsorted(rare, encoded.offsets), pa.int32())
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "n_tokens": np.diff(encoded.offsets),
                    "log_counts": segment_sums(log_count, encoded.offsets),
                    "score": segment_sums(
                        unit_log_prob + log_count - log_mass[encoded.targets],
                        encoded.offsets,
                    ),
                    "n_known": np.diff(encoded.offsets) - np.diff(rare_offsets),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, encoded.tokens.take(rare).cast(pa.binary())
                    ),
                }
            )

    stats_schema = "n_tokens bigint, log_counts double, score double, n_known bigint"
    return texts.mapInArrow(
        score_partition, f"id bigint, {stats_schema}, rare array<binary>"
    )


def _lookup_rare_token_counts(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the `row` and training `count` of each `rare` token that occurred in training.

    A rare token can still be a hot key: it may be too long for the vocabulary, or frequent only in the texts being
    scored. The salted join uses the token hash as its key, so the hot-key broadcast is bounded for any token length.
    """
    rare_tokens = scored.select("row", explode("rare").alias("used")).withColumn(
        "hash", xxhash64("used")
    )
    joined = salted_join(
        rare_tokens, counts.withColumn("hash", xxhash64("token")), "hash", ["row"]
    )
    return joined.filter(col("used") == col("token")).select("row", "count")


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score`.

    `score` is the log10 probability of the whole text under the model, and `base_score` under smoothed unigram counts.
    Null or empty text is scored as a single end token. Rows with null or duplicate ids are scored independently.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text")
    )
    scored = _score_with_vocabulary(texts, model.lexicon, model.shape, model.state)
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_counts = _lookup_rare_token_counts(scored, model.counts)
    corrections = rare_counts.groupBy("row").agg(
        count("*").alias("n_seen"),
        F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
    )
    gain = coalesce("gain", lit(0.0))
    log_total = log10(lit(model.total + SMOOTHING * (model.distinct + 1)))
    return scored.join(corrections, "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        (col("n_known") + coalesce("n_seen", lit(0))).alias("n_known"),
        (col("log_counts") + gain - col("n_tokens") * log_total).alias("base_score"),
        (col("score") + gain).alias("score"),
    )
