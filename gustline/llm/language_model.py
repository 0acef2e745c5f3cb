"""Train and apply an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with Spark.

All n-grams in the corpus are counted, without pruning. Each order takes one shuffle: a task aggregates one shard of
n-grams, writes it as a sorted hash array, and emits partial counts for their suffixes and contexts.
Scoring needs no shuffle, since workers memory-map the arrays and read only the pages they need.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.batches import (
    split_batches,
    hash_tuples,
    downcast_unsigned,
    split_words,
)
from gustline.llm.columns import select_id_and_text, to_valid_utf8
from gustline.llm.hash_arrays import ShardedHashTable
from gustline.llm.tallies import (
    SHARD_BLOCK_ARROW_SCHEMA,
    SHARD_BLOCK_SCHEMA,
    Tallies,
    pack,
    unpack,
)
from gustline.sources.folders import Folder
from gustline.workspace import new_folder_path

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Word ids: 0 is out-of-vocabulary, 1 is the start token that pads the initial context, and the vocabulary follows.
_START, _FIRST_WORD = 1, 2
# Sentinel word hash for the end token.
_END_HASH = 0
_BATCH_BYTES = 3 * 2**20
_VOCABULARY_SHARD_BYTES = 32 * 2**20
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class NgramStats:
    """Statistics for one order: distinct n-grams (``types``), ``total`` count and counts of counts 1-4 (``rare``)."""

    shards: int
    types: int
    total: int
    rare: list[int]

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+."""
        if all(self.rare):
            ratio = self.rare[0] / (self.rare[0] + 2 * self.rare[1])
            estimates = [
                k - (k + 1) * ratio * self.rare[k] / self.rare[k - 1] for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """A model stored at the URI ``folder``, with stats for raw counts of ``words`` and ``levels`` from unigrams up."""

    folder: str
    words: NgramStats
    levels: list[NgramStats]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_tokens: int = 1_200_000,
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row in ``docs`` and save the model to ``folder``, which must be new.

        Each text is tokenized into ASCII-lowercased words plus an end token; null text yields only the end token.
        Rows are not deduplicated. A model trained on empty input assigns probability 1 to every text.
        """
        spark = docs.sparkSession
        model_folder = Folder(spark, folder or new_folder_path(spark, "language-model"))
        if order < 1 or model_folder.has_data():
            raise ValueError("order must be positive, and folder must be new")
        folder = model_folder.uri()
        texts = docs.select(to_valid_utf8("text").alias("text"))
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1

        vocabulary = _vocabulary_table(
            folder, math.ceil(text_bytes / _VOCABULARY_SHARD_BYTES)
        )
        blocks = texts.mapInArrow(
            lambda batches: pack(_count_words(batches), vocabulary), SHARD_BLOCK_SCHEMA
        )
        _map_shards(
            blocks, vocabulary, partial(_write_vocabulary_shard, vocabulary)
        ).count()
        word_stats = _compute_ngram_stats(spark, vocabulary)

        tables = _ngram_tables(
            folder, order, math.ceil(word_stats.total / shard_tokens) or 1
        )
        count_ngrams = partial(_count_ngrams, vocabulary, order)
        blocks = texts.mapInArrow(
            lambda batches: pack(count_ngrams(batches), tables[-1]), SHARD_BLOCK_SCHEMA
        )
        for n in range(order, 0, -1):
            blocks = _map_shards(
                blocks, tables[n - 1], partial(_write_ngram_shard, tables[:n])
            )
        blocks.count()

        model = cls(
            folder, word_stats, [_compute_ngram_stats(spark, table) for table in tables]
        )
        fs, path = pyarrow.fs.FileSystem.from_uri(f"{folder}/model.json")
        with fs.open_output_stream(path) as stream:
            stream.write(
                json.dumps(
                    [asdict(stats) for stats in (model.words, *model.levels)]
                ).encode()
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        folder = Folder(spark, folder).uri()
        fs, path = pyarrow.fs.FileSystem.from_uri(f"{folder}/model.json")
        with fs.open_input_stream(path) as stream:
            word_stats, *ngram_stats = (
                NgramStats(**fields) for fields in json.loads(stream.read())
            )
        return cls(folder, word_stats, ngram_stats)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the same under an add-one smoothed
        unigram model. ``n_known`` counts in-vocabulary tokens; all other words map to a single unknown token. Null
        and duplicate ids pass through, and other columns are ignored.
        """
        scored = select_id_and_text(docs).mapInArrow(self._score_batches, _SCORE_SCHEMA)
        return scored.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        order = len(self.levels)
        vocabulary = _vocabulary_table(self.folder, self.words.shards)
        tables = _ngram_tables(self.folder, order, self.levels[0].shards)
        for batch in split_batches(batches, _BATCH_BYTES):
            hashes, stream, lengths = _build_token_stream(batch["text"], order)
            counts, ids = _lookup_tokens(vocabulary, hashes)
            positions = np.flatnonzero(stream < len(hashes))
            offsets = np.cumsum(lengths) - lengths
            base_log_probs = np.log10(
                (counts + 1) / (self.words.total + self.words.types + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(
                        (counts > 0)[stream[positions]], offsets, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(
                        base_log_probs[stream[positions]], offsets
                    ),
                    "score": np.add.reduceat(
                        np.log10(self._probabilities(tables, ids, stream)[positions]),
                        offsets,
                    ),
                }
            )

    def _probabilities(
        self, tables: list[ShardedHashTable], ids: np.ndarray, stream: np.ndarray
    ) -> np.ndarray:
        """Compute each token's conditional probability, interpolating from the uniform distribution up each order."""
        unigrams = self.levels[0]
        entries = tables[0].lookup(hash_tuples([ids]))
        empty_context = np.array(
            [
                unigrams.total,
                *unigrams.rare[:2],
                unigrams.types - sum(unigrams.rare[:2]),
            ]
        )
        probs = _interpolate_probabilities(
            entries[0], empty_context[:, None], unigrams, 1 / (self.words.types + 1)
        )[stream]
        tokens = ids[stream]
        entries = entries.take(stream, axis=1)
        for n in range(2, len(tables) + 1):
            contexts = entries[1:, :-1]
            entries = tables[n - 1].lookup(hash_tuples(_sliding_windows(tokens, n)))
            probs[n - 1 :] = _interpolate_probabilities(
                entries[0], contexts, self.levels[n - 1], probs[n - 1 :]
            )
        return probs


def _interpolate_probabilities(
    counts: np.ndarray,
    contexts: np.ndarray,
    stats: NgramStats,
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Discount the counts and redistribute each context's discounted mass according to ``lower_order_probs``."""
    discounts, (totals, *counts_of_counts) = stats.discounts(), contexts
    backoff_mass = sum(
        discount * num_types
        for discount, num_types in zip(discounts[1:], counts_of_counts)
    )
    is_unseen = totals == 0
    discounted_counts = counts - discounts[np.minimum(counts, 3)]
    return (
        discounted_counts + (backoff_mass + is_unseen) * lower_order_probs
    ) / np.maximum(totals + is_unseen, counts)


def _vocabulary_table(folder: str, num_shards: int) -> ShardedHashTable:
    """Return the table that maps each word to its count and id."""
    return ShardedHashTable(f"{folder}/words", num_shards, width=2, tail_bits=64)


def _ngram_tables(folder: str, order: int, num_shards: int) -> list[ShardedHashTable]:
    """Return one table per order, keyed by word ids: raw counts at the highest order, continuation counts below it.

    Lower-order entries also hold context statistics: the total count of the n-grams that extend them, and how many
    of those have a count of 1, 2 and 3+.
    """
    return [
        ShardedHashTable(f"{folder}/{n}-grams", num_shards, 1 if n == order else 5)
        for n in range(1, order + 1)
    ]


def _build_token_stream(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, all texts as one stream of indices into them, and each text's token count.

    Each text is left-padded with ``order - 1`` start tokens, whose index is one past the last hash.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(words.distinct_hashes(), np.uint64(_END_HASH))
    lengths = np.bincount(words.rows, minlength=len(texts)) + 1
    stream = np.full(len(words.codes) + order * len(texts), len(hashes))
    stream[np.arange(len(words.codes)) + words.rows * order + order - 1] = words.codes
    stream[np.cumsum(lengths + order - 1) - 1] = len(hashes) - 1
    return hashes, stream, lengths


def _lookup_tokens(
    vocabulary: ShardedHashTable, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up the count and id of each token, and append an entry for the start token."""
    counts, ids = vocabulary.lookup(hash_tuples([hashes]))
    return np.append(counts, 0), downcast_unsigned(np.append(ids, _START))


def _sliding_windows(tokens: np.ndarray, size: int) -> list[np.ndarray]:
    return [tokens[offset : len(tokens) - size + 1 + offset] for offset in range(size)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Tallies]:
    for batch in split_batches(batches, _BATCH_BYTES):
        hashes, stream, _ = _build_token_stream(batch["text"], 1)
        yield Tallies([hashes], [downcast_unsigned(np.bincount(stream))])


def _count_ngrams(
    vocabulary: ShardedHashTable, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Tallies]:
    for batch in split_batches(batches, _BATCH_BYTES):
        hashes, stream, _ = _build_token_stream(batch["text"], order)
        ngrams = _sliding_windows(_lookup_tokens(vocabulary, hashes)[1][stream], order)
        is_token = ngrams[-1] != _START
        yield Tallies(
            [column[is_token] for column in ngrams], [np.ones(is_token.sum(), np.uint8)]
        )


def _map_shards(
    parcels: DataFrame,
    table: ShardedHashTable,
    write_shard: Callable[[pa.Table], Iterable],
) -> DataFrame:
    """Apply ``write_shard`` to each shard's blocks in its own task. An empty block per shard ensures none is skipped."""
    shard_ids = parcels.sparkSession.range(table.shards, numPartitions=1)
    empty_blocks = shard_ids.select(F.col("id").cast("int").alias("shard"))
    partitioned = parcels.unionByName(
        empty_blocks, allowMissingColumns=True
    ).repartitionById(table.shards, "shard")
    return partitioned.groupBy("shard").applyInArrow(
        lambda blocks: pa.Table.from_batches(
            write_shard(blocks), SHARD_BLOCK_ARROW_SCHEMA
        ),
        SHARD_BLOCK_SCHEMA,
    )


def _write_vocabulary_shard(
    vocabulary: ShardedHashTable, parcels: pa.Table
) -> list[pa.RecordBatch]:
    """Write a shard, assigning ids by frequency within it so frequent words get small ids without a global sort."""
    shard = parcels["shard"][0].as_py()
    keys, (_, [counts]) = unpack(parcels, 1, 1)
    ids = np.empty(len(keys), np.int64)
    ids[np.argsort(counts, kind="stable")[::-1]] = (
        _FIRST_WORD + shard + np.arange(len(keys)) * vocabulary.shards
    )
    vocabulary.write(shard, keys, [counts, ids])
    return []


def _write_ngram_shard(
    tables: list[ShardedHashTable], parcels: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Write one shard of ``tables[-1]``, and emit suffix and context counts for the next lower order."""
    keys, (ngrams, values) = unpack(parcels, len(tables), tables[-1].width)
    tables[-1].write(parcels["shard"][0].as_py(), keys, values)
    if len(tables) > 1:
        is_observed = values[0] > 0
        ngrams, counts = [column[is_observed] for column in ngrams], values[0][
            is_observed
        ]
        zeros = np.zeros(len(counts), np.uint8)
        count_indicators = [
            mask.view(np.uint8) for mask in (counts == 1, counts == 2, counts >= 3)
        ]
        yield from pack([Tallies(ngrams[1:], [zeros + 1, *[zeros] * 4])], tables[-2])
        yield from pack(
            [Tallies(ngrams[:-1], [zeros, counts, *count_indicators])], tables[-2]
        )


def _compute_ngram_stats(spark: SparkSession, table: ShardedHashTable) -> NgramStats:
    def compute_shard_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                counts, num_keys = table.tally(shard)
                stats = [
                    num_keys[counts > 0].sum(),
                    num_keys @ counts,
                    *(num_keys[counts == k].sum() for k in (1, 2, 3, 4)),
                ]
                yield pa.record_batch(
                    {
                        "figure": np.arange(len(stats)),
                        "value": np.array(stats, np.int64),
                    }
                )

    sums = (
        spark.range(table.shards)
        .mapInArrow(compute_shard_stats, "figure bigint, value bigint")
        .groupBy("figure")
        .sum("value")
    )
    num_types, total, *counts_of_counts = (value for _, value in sorted(sums.collect()))
    return NgramStats(table.shards, num_types, total, counts_of_counts)
