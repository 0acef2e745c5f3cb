import random
from itertools import combinations

import pytest

from gustline.llm.components import connected_components
from gustline.llm.forest import LSHForest
from gustline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from gustline.operators.skew import TASK_ROWS_SETTING
from tests.llm.support import (
    create_df_with_conflicting_columns,
    lower_words,
    random_text,
)
from tests.support import create_df, rows_of


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = lower_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (
            labels[a] != labels[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def corpus() -> dict[int, str | None]:
    """Build a corpus with a near-threshold cluster, chained edits, a shared passage, threshold ties and edge cases."""
    rng = random.Random(5)
    original = random_text(rng, 150)
    passage = random_text(rng, 80)
    boundary_words = random_text(rng, 103).split()
    texts = [original] * 3 + [
        mutate_text(rng, original, rng.randint(1, 9)) for _ in range(120)
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(40)]
    texts.append(random_text(rng, 100))
    for _ in range(20):
        texts.append(mutate_text(rng, texts[-1], 2))
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:83]),
        " ".join(boundary_words[21:]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tb ",
        "a b c",
        "b a",
        "É",
        "é",
        "x " * 9,
        "x " * 50_000,
    ]
    texts += [long_text := random_text(rng, 20_000), mutate_text(rng, long_text, 100)]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("forest", "task_rows"),
    [(LSHForest(), 1_000_000), (LSHForest(neighbours=0), 12_000)],
    ids=["as set", "small blocks"],
)
def test_components_match_brute_force(spark, configure, forest, task_rows):
    configure({TASK_ROWS_SETTING: task_rows})
    texts = corpus()
    assert rows_of(
        find_near_duplicates(
            create_df_with_conflicting_columns(spark, list(texts.items())),
            4,
            80,
            forest,
        )
    ) == brute_force_clusters(texts, 4)


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second = (random_text(random.Random(seed), 60) for seed in (6, 7))
    rows = [
        (2, first),
        (2, first),
        (5, f"{first} more"),
        (None, first),
        (7, second),
        (8, None),
        (9, None),
    ]
    docs = create_df_with_conflicting_columns(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df.select("doc_id")) == [
        (None,),
        (2,),
        (7,),
        (8,),
        (9,),
    ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(8).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
        (None, 901),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 300), 500]
    ]
    assert (
        rows_of(
            connected_components(create_df(spark, edges, "node bigint, peer bigint"))
        )
        == expected
    )
