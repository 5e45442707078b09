"""Score documents by masked pseudo-likelihood: the sum of each token's log probability given its context.

Tokens are lowercased words and runs of punctuation. The most frequent tokens each have a dedicated symbol in the
network. The rest share one symbol per suffix bucket, whose probability is split in proportion to their corpus counts.
No token is dropped or replaced by an unknown-word (UNK) placeholder.

Training uses every token. In each round, every task trains a model replica on its partition of the round's documents,
and Spark averages the replicas. Only the weights and a fixed number of token counts are broadcast; counts for rarer
tokens stay in a DataFrame and are joined.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.llm import arrays
from partledger.llm.learning import Adam
from partledger.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    store,
    decode_texts,
)
from partledger.llm.window_network import NetworkShape, ForwardPass, initialize_weights
from partledger.llm.words import Characters, Words

DEFAULT_SHAPE = NetworkShape()
ROUNDS = 4
BATCH_TOKENS = 2048
LEARNING_RATE = 0.01
BROADCAST_TOKENS = 1 << 18

# The lowest byte of a token's hash is replaced by a hash of its last two characters.
_SUFFIX_BUCKETS = 256
_SLICES_PER_COUNT = 64
# Averaging cannot make up for undertrained replicas, so cap the replica count to give each about this many steps.
_STEPS_PER_REPLICA = 100


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens and their counts in descending order, plus the total count of each suffix bucket."""

    tokens: pd.Index
    counts: np.ndarray
    own_symbols: int
    ending_counts: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if out of vocabulary) and its symbol."""
        ranks = self.tokens.get_indexer(tokens)
        has_own_symbol = (ranks >= 0) & (ranks < self.own_symbols)
        return ranks, np.where(
            has_own_symbol, ranks, self.own_symbols + (tokens & _SUFFIX_BUCKETS - 1)
        )

    def symbol_counts(self) -> np.ndarray:
        """Return the corpus frequency of each symbol."""
        top_counts = self.counts[: self.own_symbols]
        return np.concatenate(
            [
                top_counts,
                np.zeros(self.own_symbols - len(top_counts)),
                self.ending_counts,
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its broadcast ``Vocabulary``, and a DataFrame of every ``token`` with its ``count``."""

    shape: NetworkShape
    weights: np.ndarray
    vocabulary: Broadcast
    counts: DataFrame


def fit_language_model(
    docs: DataFrame,
    shape: NetworkShape = DEFAULT_SHAPE,
    epochs: int = 1,
    rounds: int = ROUNDS,
    batch_tokens: int = BATCH_TOKENS,
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> LanguageModel:
    """Count all corpus tokens, then train for ``epochs`` epochs, averaging the replicas ``rounds`` times per epoch.

    Duplicate rows are all counted, and an empty corpus produces a uniform model. The weights vary slightly with the
    corpus partitioning. ``broadcast_tokens`` affects the query plan but not the scores.
    """
    if not 0 < shape.symbols - _SUFFIX_BUCKETS <= broadcast_tokens:
        raise ValueError(
            f"The network needs over {_SUFFIX_BUCKETS} symbols, and at most broadcast_tokens more than that."
        )
    partial_counts = map_partitions(
        docs.select("text"), _count_tokens, "token long, count long"
    )
    counts = store(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    vocabulary = _build_vocabulary(
        counts, shape.symbols - _SUFFIX_BUCKETS, broadcast_tokens
    )
    weights = initialize_weights(shape, vocabulary.symbol_counts())
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    max_replicas = (
        int(
            vocabulary.symbol_counts().sum()
            // (rounds * batch_tokens * _STEPS_PER_REPLICA)
        )
        + 1
    )

    for step in range(epochs * rounds):
        texts = docs.where(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == step % rounds
        ).select("text")
        lr = LEARNING_RATE * (1 - step / (epochs * rounds))
        train = partial(
            _train_replica,
            shape=shape,
            start=weights,
            vocabulary=vocabulary_bc,
            rate=lr,
            size=batch_tokens,
        )
        replicas = map_partitions(
            texts.coalesce(max_replicas), train, "tokens long, weights array<float>"
        )
        weights = _average_replicas(replicas, weights)
    return LanguageModel(shape, weights, vocabulary_bc, counts)


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` (natural log) and pseudo-``perplexity`` for each row.

    Null, empty and blank texts have no tokens, zero log likelihood and null perplexity. Long texts are not truncated,
    and identical texts get the same score. Unseen tokens are given a count of one. Every row is scored, even if its id
    is null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    score_batch = partial(
        _score_texts,
        shape=model.shape,
        weights=model.weights,
        vocabulary=model.vocabulary,
    )
    schema = "doc_id long, n_tokens long, known_part double, rare_tokens array<long>"
    scored = map_slices(
        docs.select(docs["doc_id"].cast("long"), "text"), "text", score_batch, schema
    )
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_token_scores = (
        scored.select("row", F.explode("rare_tokens").alias("token"))
        .join(model.counts.where("count > 1"), "token")
        .groupBy("row")
        .agg(F.sum(F.log("count")).alias("rare_part"))
    )
    log_likelihood = F.col("known_part") + F.coalesce("rare_part", F.lit(0.0))
    perplexity = F.exp(F.try_divide(-log_likelihood, "n_tokens"))
    return scored.join(rare_token_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        perplexity.alias("perplexity"),
    )


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's tokens as signed hashes, and the offsets that delimit each text."""
    characters = Characters.of(decode_texts(batch))
    words = Words.of(characters, with_symbols=True)
    last_char = characters.lowered[words.ends - 1]
    prev_char = characters.lowered[np.maximum(words.ends - 2, words.starts)]
    suffix_buckets = (
        arrays.mix64(last_char.astype(np.uint64) << 32 | prev_char)
        & _SUFFIX_BUCKETS - 1
    )
    return (words.hashes & ~np.uint64(_SUFFIX_BUCKETS - 1) | suffix_buckets).view(
        np.int64
    ), words.bounds


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for token_arrays in batched(
        (_tokenize(batch)[0] for batch in slice_batches(batches, "text")),
        _SLICES_PER_COUNT,
    ):
        tokens, counts = np.unique(np.concatenate(token_arrays), return_counts=True)
        yield {"token": tokens, "count": counts}


def _build_vocabulary(
    counts: DataFrame, own_symbols: int, broadcast_tokens: int
) -> Vocabulary:
    top_tokens = _collect_top_tokens(counts, broadcast_tokens).sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens = top_tokens["token"].to_numpy()
    token_counts = top_tokens["count"].to_numpy()
    bucket_totals = (
        counts.groupBy(F.pmod("token", F.lit(_SUFFIX_BUCKETS)))
        .agg(F.sum("count"))
        .toArrow()
    )
    suffix_counts = np.bincount(
        bucket_totals[0].to_numpy(), bucket_totals[1].to_numpy(), _SUFFIX_BUCKETS
    )
    suffix_counts -= np.bincount(
        tokens[:own_symbols] % _SUFFIX_BUCKETS,
        token_counts[:own_symbols],
        _SUFFIX_BUCKETS,
    )
    return Vocabulary(pd.Index(tokens), token_counts, own_symbols, suffix_counts)


def _collect_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the ``limit`` most frequent tokens.

    A coarse histogram filters out low counts first; otherwise one task would merge a full top-k list per partition.
    """
    frequency_bin = F.floor(8 * F.log2("count"))
    token_count, min_bin = 0, 0
    for min_bin, bin_size in sorted(
        counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (token_count := token_count + bin_size) >= limit:
            break
    return (
        counts.where(frequency_bin >= min_bin)
        .orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    shape: NetworkShape,
    start: np.ndarray,
    vocabulary: Broadcast,
    rate: float,
    size: int,
) -> Iterator[Columns]:
    weights = start.copy()
    token_count = 0
    rng = np.random.default_rng(0)
    optimizer = Adam(weights)
    for batch in slice_batches(batches, "text"):
        tokens, offsets = _tokenize(batch)
        padded, positions = shape.pad(vocabulary.value.look_up(tokens)[1], offsets)
        for minibatch in _split_into_batches(rng.permutation(positions), size):
            optimizer.step(
                ForwardPass(shape, weights, padded, minibatch).gradient(), rate
            )
        token_count += len(tokens)
    if token_count:
        yield {"tokens": [token_count], "weights": [weights]}


def _average_replicas(replicas: DataFrame, start: np.ndarray) -> np.ndarray:
    """Average the trained replicas, weighted by token count. Fall back to ``start`` if there are none."""
    means = (
        replicas.select("tokens", F.posexplode("weights").alias("position", "weight"))
        .groupBy("position")
        .agg(
            (
                F.sum(F.col("weight").cast("double") * F.col("tokens"))
                / F.sum("tokens")
            ).alias("mean")
        )
        .toArrow()
    )
    weights = start.copy()
    weights[means["position"].to_numpy()] = means["mean"].to_numpy()
    return weights


def _score_texts(
    batch: pa.RecordBatch,
    shape: NetworkShape,
    weights: np.ndarray,
    vocabulary: Broadcast,
) -> Columns:
    """Compute each text's partial log likelihood, excluding the log counts of its rare tokens."""
    vocab, (tokens, offsets) = vocabulary.value, _tokenize(batch)
    ranks, symbols = vocab.look_up(tokens)
    padded, positions = shape.pad(symbols, offsets)
    scores = np.zeros(len(tokens))
    for minibatch in _split_into_batches(np.arange(len(tokens)), BATCH_TOKENS):
        scores[minibatch] = ForwardPass(
            shape, weights, padded, positions[minibatch]
        ).log_probabilities()

    is_bucketed = symbols >= vocab.own_symbols
    is_bucketed_in_vocab = ranks >= vocab.own_symbols
    is_rare = ranks < 0
    scores[is_bucketed] -= np.log1p(vocab.ending_counts)[
        symbols[is_bucketed] - vocab.own_symbols
    ]
    scores[is_bucketed_in_vocab] += np.log(vocab.counts[ranks[is_bucketed_in_vocab]])
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "known_part": np.bincount(
            arrays.offsets_to_segment_ids(offsets), scores, len(batch)
        ),
        "rare_tokens": arrays.to_lists(
            tokens[is_rare],
            arrays.lengths_to_offsets(arrays.count_per_segment(is_rare, offsets)),
        ),
    }


def _split_into_batches(positions: np.ndarray, size: int) -> Iterable[np.ndarray]:
    return (
        np.array_split(positions, -(-len(positions) // size)) if len(positions) else ()
    )
