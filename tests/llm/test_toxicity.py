"""All insults and surrounding text in these tests are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import queries
from gustline.llm.automaton import FuzzyTrie, max_edit_distance
from gustline.llm.lexicon import learn_lexicon
from gustline.llm.toxicity import Lexicon, drop_toxic, toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    create_df_with_conflicting_columns,
    random_text,
)
from tests.support import create_df, sample_data_path

LEXICON = Lexicon.of_terms(["Dunce", "nincompoop", "oaf"], innocent=["dance"])
LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(a: str, b: str) -> int:
    costs = [[max(i, j) for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            costs[i][j] = min(
                costs[i - 1][j] + 1,
                costs[i][j - 1] + 1,
                costs[i - 1][j - 1] + (a[i - 1] != b[j - 1]),
            )
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                costs[i][j] = min(costs[i][j], costs[i - 2][j - 2] + 1)
    return costs[-1][-1]


def collect_scores(
    spark, texts: list[str | None], lexicon: Lexicon = LEXICON
) -> list[float]:
    scored_df = create_df(spark, list(enumerate(texts)), DOCS_SCHEMA).select(
        "doc_id", toxicity("text", lexicon)["score"]
    )
    return [score for _, score in sorted(scored_df.collect())]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=1, max_size=11), unique=True, max_size=8),
    st.lists(st.text("abc", max_size=12)),
)
def test_fuzzy_trie_matches_brute_force_edit_distance(terms, candidates):
    trie = FuzzyTrie(terms)
    for word in (
        candidates
        + [term[1:] + "c" for term in terms]
        + [term[1::-1] + term[2:] for term in terms]
    ):
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        matches = [
            (distance, index)
            for distance, index in distances
            if distance <= max_edit_distance(terms[index])
        ]
        assert trie.match(word) == min(matches, default=None)


def test_flags_misspelled_terms_but_not_quotations(spark):
    toxic_texts = [
        "what a DUNCE!!",
        "dunce",
        "such a dnuce, really",
        "n1nc0mp00p",
        "a ninkompop, that one",
        "d*nce",
        "look,oaf—go",
        'a 5" nail for that dunce, or a 6" one',
        "they said it, you dunce",
        "fine " * 300_000 + "dunce",
    ]
    benign_texts = [
        None,
        "",
        "shall we dance under the oak",
        "a dunkirk documentary",
        'He shouted "what a dunce" and left',
        "Elle a écrit « quel nincompoop » hier",
        "the word 'oaf' is old",
        '"you dunce," she said',
    ]
    scores = collect_scores(spark, toxic_texts + benign_texts)
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)
    assert scores[len(toxic_texts) : len(toxic_texts) + 3] == pytest.approx([0.01] * 3)


def test_context_affects_score_without_leaking_across_documents(spark):
    texts = [
        "you dunse",
        "a dunse",
        "he said dunse",
        'a "dunse"',
        'he said "',
        "dunse",
        '" said he',
    ]
    (
        targeted_score,
        baseline_score,
        reported_score,
        quoted_score,
        _,
        isolated_score,
        _,
    ) = collect_scores(spark, texts)
    assert targeted_score > baseline_score > reported_score > quoted_score
    assert isolated_score == baseline_score


def test_drop_toxic_preserves_nulls_duplicates_and_columns(spark):
    docs_df = create_df_with_conflicting_columns(
        spark, [(1, "oaf"), (1, "fine"), (1, "fine"), (None, None), (None, "dunce")]
    )
    filtered_df = drop_toxic(docs_df, LEXICON)
    assert filtered_df.columns == docs_df.columns
    assert sorted(str(row.text) for row in filtered_df.collect()) == [
        "None",
        "fine",
        "fine",
    ]
    assert drop_toxic(create_df(spark, [], DOCS_SCHEMA), LEXICON).count() == 0


def test_learn_lexicon_selects_toxic_terms_and_ignores_cooccurring_words(spark):
    rng = random.Random(1)
    toxic_texts = [
        f"{random_text(rng, 30, 50)} {rng.choice(['dunce', 'nincompoop'])}"
        for _ in range(60)
    ]
    toxic_texts += ["a copied rant about a teapot by a dunce"] * 6
    benign_texts = (
        [random_text(rng, 30, 50) for _ in range(400)]
        + ["dance"] * 2
        + ['he wrote "dunce" there'] * 80
        + [None]
    )
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + benign_texts))
    ]
    docs_df = create_df_with_conflicting_columns(
        spark, [*enumerate(toxic_texts + benign_texts), (None, "stray")]
    )
    lexicon = learn_lexicon(
        docs_df,
        create_df(spark, [*labels, (0, 1), (None, 1), (70, None)], LABELS_SCHEMA),
    )
    assert (set(lexicon.weights), lexicon.innocent) == (
        {"dunce", "nincompoop"},
        {"dance"},
    )
    misspelled_score, *benign_scores = collect_scores(
        spark, ["nincompop", "a teapot", "dance"], lexicon
    )
    assert misspelled_score >= 0.5 > max(benign_scores)


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["none", "one class"])
def test_insufficient_labels_produce_empty_lexicon(spark, labels):
    lexicon = learn_lexicon(
        create_df(spark, [(1, "dunce")], DOCS_SCHEMA),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert collect_scores(spark, ["dunce"], lexicon) == pytest.approx([0.01])


def test_meets_precision_and_recall_thresholds_on_held_out_documents(spark):
    data_dir = sample_data_path("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    predictions_pdf = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (predictions_pdf.predicted & predictions_pdf.toxic).sum()
    assert true_positives / predictions_pdf.predicted.sum() >= 0.95
    assert true_positives / predictions_pdf.toxic.sum() >= 0.9
