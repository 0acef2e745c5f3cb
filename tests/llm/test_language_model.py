import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.fs
import pytest

from gustline.llm import queries
from gustline.llm.hash_arrays import ShardedHashTable, resolve_local_path
from gustline.llm.language_model import LanguageModel
from tests.llm.support import (
    DOCS_SCHEMA,
    create_df_with_conflicting_columns,
    lower_words,
)
from tests.support import assert_same_rows, create_df, sample_data_path

# These sentinels cannot collide with words, which never contain whitespace.
START, END = " start", " end"


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(
            token for text in texts for token in [*lower_words(text), END]
        )
        self.smoothed_total = self.words.total() + len(self.words) + 1
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(ngram[1:] for ngram in self.counts[size + 1])
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for size, counts in self.counts.items():
            n = Counter(counts.values())
            self.discounts[size] = [
                0,
                *(
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].update(
                    total=count, given_up=self.discounts[size][min(count, 3)]
                )

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + lower_words(text) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        context = self.followers[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        if not context:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + context["given_up"] * backoff_prob
        ) / context["total"]

    def scores(self, text: str | None) -> tuple:
        token_counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        unigram_score = sum(
            math.log10((count + 1) / self.smoothed_total) for count in token_counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(token_counts), sum(map(bool, token_counts)), unigram_score, score


def zipf_texts(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(f"W{int(1500 ** rng.random() ** 2)}" for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(13)
    train_texts = [*zipf_texts(rng, 300), None, "", "É é", "É é", "w1 " * 70_000]
    model = LanguageModel.train(
        create_df_with_conflicting_columns(
            spark, [(None, text) for text in train_texts]
        ),
        order,
        shard_tokens=30_000,
    )
    texts = [*train_texts[-25:], *zipf_texts(rng, 30), "never seen w1\tw2"]
    reference_model = ReferenceKneserNeyModel(train_texts, order)
    scored = model.score(
        create_df_with_conflicting_columns(spark, [*enumerate(texts), (None, "w1")])
    ).drop("perplexity")
    expected = [
        (doc_id, *reference_model.scores(text))
        for doc_id, text in [*enumerate(texts), (None, "w1")]
    ]
    assert_same_rows(scored.collect(), expected, 1e-9)


def test_saves_and_loads_model(spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    docs = create_df(spark, [(1, "a")], DOCS_SCHEMA)
    LanguageModel.train(docs, 2, model_dir, shard_tokens=1)
    # Unigrams: (1 - 0.5) / 2 + 0.5 / 3 = 5 / 12. Each bigram: (1 - 0.5) + 0.5 * 5 / 12 = 17 / 24.
    assert LanguageModel.load(spark, model_dir).score(
        docs
    ).first().perplexity == pytest.approx(24 / 17)
    with pytest.raises(ValueError, match="must be new"):
        LanguageModel.train(docs, 2, model_dir)


def test_outperforms_unigram_baseline_on_held_out_text(spark):
    held_out = (
        queries.language_model_scores(spark, sample_data_path("sf0.01"))
        .where("held_out")
        .toPandas()
    )
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_hash_table_returns_stored_values_and_zero_for_missing_keys(tmp_path):
    random_keys = np.random.default_rng(14).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    keys = np.unique(np.append(random_keys, np.uint64([0, 2**64 - 1])))
    values = np.arange(len(keys)) % 1000 * (np.arange(len(keys)) % 3 != 1)
    table = ShardedHashTable(tmp_path.as_uri(), shards=3, width=1)
    for shard in range(3):
        shard_mask = (table.shard_of(keys) == shard) & (values > 0)
        table.write(shard, keys[shard_mask], [values[shard_mask]])
    assert (table.lookup(keys[::-1])[0] == values[::-1]).all()


def test_remote_file_is_downloaded_for_memory_mapping(spark, tmp_path):
    (tmp_path / "shard").write_bytes(b"content")
    filesystem = pyarrow.fs.SubTreeFileSystem(
        str(tmp_path), pyarrow.fs.LocalFileSystem()
    )
    with open(resolve_local_path(filesystem, "shard"), "rb") as local_file:
        assert local_file.read() == b"content"
