"""Learn a lexicon of abusive terms from document-level toxicity labels."""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.automaton import FuzzyTrie
from gustline.llm.batches import split_batches, run_starts
from gustline.llm.columns import select_id_and_text, words_of
from gustline.llm.toxicity import (
    BATCH_BYTES,
    SPELLING_PRIOR,
    Lexicon,
    is_quoted,
    find_term_matches,
    tokenize,
    toxicity,
)
from gustline.workspace import materialize

# Priors: the odds that a word is abusive, and the fraction of documents containing an abusive word that are toxic.
_PRIOR_ODDS, _TOXIC_SHARE = 1 / 500, 0.95
_MIN_SEVERITY = 0.1
# A document is not attributed to a candidate term if it contains another with this many times the toxic count.
_DOMINANCE_RATIO = 3
_WORDS_PER_TERM = 10
_STEPS_PER_BIT, _STEPS = 4, 128
_FUZZY_MATCH_SCHEMA = (
    "word string, toxic bigint, clean bigint, edits bigint, term bigint"
)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 500_000,
    max_terms: int = 10_000,
) -> Lexicon:
    """Learn the terms that predict toxicity from ``docs`` and their ``labels`` (``doc_id``, ``toxic``).

    Candidate terms are words that occur, unquoted, almost only in toxic documents. Each toxic document is then
    attributed to its most frequent candidates, which filters out rare words that merely co-occur with an abusive
    term or come from duplicates of one text. Finally, the decision threshold is set to the lowest evidence value
    that minimizes classification errors.

    Training uses at most ``max_labelled`` labels, sampled by id hash. The lexicon contains at most ``max_terms``
    terms and ten times as many allowlisted words. Label rows with a null are ignored, and an id with conflicting
    labels is treated as toxic. The lexicon is empty unless there is both toxic and clean text.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("boolean")
    ).dropna()
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
    )
    labelled = materialize(
        select_id_and_text(docs).join(F.broadcast(sample.limit(max_labelled)), "doc_id")
    )

    batch_counts = labelled.mapInArrow(
        _count_documents, "word string, toxic bigint, clean bigint"
    )
    counts = materialize(
        batch_counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return Lexicon({})

    def select_top_terms(words: DataFrame, limit: int) -> DataFrame:
        scored = words.withColumn("severity", _severity(toxic / (toxic + clean)))
        return (
            scored.filter(F.col("severity") >= _MIN_SEVERITY)
            .orderBy(F.desc("toxic"), "word")
            .limit(limit)
        )

    candidates = select_top_terms(
        counts.filter(F.col("word").rlike(r"\p{L}")), _WORDS_PER_TERM * max_terms
    ).toArrow()
    attributions = labelled.filter("toxic").mapInArrow(
        partial(_attribute_toxic_documents, candidates), counts.schema
    )
    attributed_counts = attributions.groupBy("word", "clean").agg(
        F.sum("toxic").alias("toxic")
    )
    severities = {
        row.word: row.severity
        for row in select_top_terms(attributed_counts, max_terms).collect()
    }
    return _calibrate_threshold(
        _fit_spelling_weights(severities, counts, _WORDS_PER_TERM * max_terms), labelled
    )


def _severity(base_rate: float) -> Column:
    """Return the posterior probability that a word is abusive, times the smoothed toxic rate of its documents."""
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_llr = math.log(_TOXIC_SHARE / base_rate)
    clean_llr = math.log((1 - _TOXIC_SHARE) / (1 - base_rate))
    log_odds = math.log(_PRIOR_ODDS) + toxic * toxic_llr + clean * clean_llr
    return toxic / (toxic + clean + 1) / (1 + F.exp(-log_odds))


def _fit_spelling_weights(
    severities: dict[str, float], counts: DataFrame, max_allowlist_size: int
) -> Lexicon:
    """Fit each term's weights by edit distance, lowering them where the observed fuzzy matches are benign."""
    matches = materialize(
        counts.mapInArrow(
            partial(_find_fuzzy_matches, list(severities)), _FUZZY_MATCH_SCHEMA
        )
    )
    is_benign = F.col("clean") >= F.col("toxic")
    allowlist = (
        matches.filter(is_benign)
        .orderBy(F.desc("clean"), "word")
        .limit(max_allowlist_size)
        .select("word")
    )
    count_rows = (
        matches.groupBy("term", "edits")
        .agg(F.count_if(~is_benign), F.count("*"))
        .collect()
    )
    match_counts = {
        (term, edits): (toxic, total) for term, edits, toxic, total in count_rows
    }

    weights = {}
    for index, (term, severity) in enumerate(severities.items()):
        toxic, total = np.transpose(
            [
                match_counts.get((index, edits), (0, 0))
                for edits in range(len(SPELLING_PRIOR))
            ]
        )
        toxic_rates = np.minimum.accumulate(
            [1.0, *((toxic + SPELLING_PRIOR) / (total + 1))[1:]]
        )
        weights[term] = tuple((severity * toxic_rates).tolist())
    return Lexicon(weights, frozenset(row.word for row in allowlist.collect()))


def _calibrate_threshold(lexicon: Lexicon, labelled: DataFrame) -> Lexicon:
    """Choose the decision threshold from a histogram of evidence by label. The minimum is one bit (probability 0.5)."""
    lexicon = replace(
        lexicon,
        typical_words=labelled.filter("toxic")
        .agg(F.avg(F.size(words_of("text"))))
        .first()[0],
    )
    bucket = F.least(
        F.floor(toxicity("text", lexicon)["evidence"] * _STEPS_PER_BIT), F.lit(_STEPS)
    )
    margins = np.zeros(_STEPS + 1)
    toxic_minus_clean = F.sum(F.when(F.col("toxic"), 1).otherwise(-1))
    for index, margin in (
        labelled.groupBy(bucket.alias("step")).agg(toxic_minus_clean).collect()
    ):
        margins[index] = margin
    errors = np.cumsum(margins)[_STEPS_PER_BIT - 1 : -1]
    return replace(lexicon, bar=1 + int(np.argmin(errors)) / _STEPS_PER_BIT)


def _find_fuzzy_matches(
    terms: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie, exact_terms = FuzzyTrie(terms), set(terms)
    for batch in batches:
        positions, edits, term_ids = find_term_matches(batch["word"], trie, exact_terms)
        yield batch.take(positions).append_column(
            "edits", pa.array(edits)
        ).append_column("term", pa.array(term_ids))


def _extract_unquoted_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the row indices and word codes of unquoted words, deduplicated per text."""
    words = tokenize(texts)
    is_unquoted = ~is_quoted(words, np.arange(len(words.codes)))
    packed_pairs = np.sort(
        words.rows[is_unquoted].astype(np.int64) << 32 | words.codes[is_unquoted]
    )
    packed_pairs = packed_pairs[run_starts(packed_pairs)]
    return words.distinct, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        vocabulary, rows, codes = _extract_unquoted_words(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic, clean = (
            np.bincount(codes[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"word": vocabulary, "toxic": toxic, "clean": clean}
        ).filter(toxic + clean > 0)


def _attribute_toxic_documents(
    suspects: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each candidate term in ``suspects``, count the toxic documents in which no other candidate dominates it."""
    candidates = suspects["word"].combine_chunks()
    clean = suspects["clean"].to_numpy()
    toxic = suspects["toxic"].to_numpy()
    for batch in split_batches(batches, BATCH_BYTES):
        vocabulary, rows, codes = _extract_unquoted_words(batch["text"])
        term_ids = pc.index_in(vocabulary, candidates).fill_null(-1).to_numpy()[codes]
        rows = rows[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        max_toxic = np.zeros(len(batch), np.int64)
        np.maximum.at(max_toxic, rows, toxic[term_ids])
        top_ids, counts = np.unique(
            term_ids[toxic[term_ids] * _DOMINANCE_RATIO > max_toxic[rows]],
            return_counts=True,
        )
        yield pa.record_batch(
            {"word": candidates.take(top_ids), "toxic": counts, "clean": clean[top_ids]}
        )
