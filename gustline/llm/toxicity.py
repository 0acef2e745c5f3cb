"""Toxicity scoring based on fuzzy lexicon matches, weighted by their context."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.automaton import FuzzyTrie
from gustline.llm.batches import (
    TokenizedTexts,
    to_list_array,
    run_starts,
    slice_by_bytes,
    split_words,
)
from gustline.llm.columns import to_valid_utf8

BATCH_BYTES = 4 * 2**20
THRESHOLD = 0.5
# Default term weight multipliers at edit distances 0, 1 and 2, used until weights are learned from labels.
SPELLING_PRIOR = (1.0, 0.8, 0.6)

# Words that report or discuss speech, and words that address the reader, in English, German, French and Spanish.
REPORTING_WORDS = """
    said says wrote writes called quoted quotes reported word words term phrase insult slur
    sagte schrieb nannte zitierte wort begriff
    dit écrit cité traité mot terme
    dijo escribió llamó citó palabra término
""".split()
ADDRESSING_WORDS = """
    you your yours yourself
    du dich dir dein deine
    tu toi vous votre
    tú eres usted vosotros
""".split()

# Score of a text with no matching terms.
_BACKGROUND_RATE = 0.01
# Lower bound on a text's length relative to the typical length, and upper bound on a single match's weight.
_SHORTEST, _SUREST = 0.25, 1 - 1e-9
# Maximum distance, in tokens, from a match to a context cue and to a quotation mark.
_CUE_WINDOW, _QUOTE_WINDOW = 5, 20
# Weight multipliers for a term inside quotation marks and for a term near a reporting word.
_QUOTED, _REPORTED = 0.25, 0.6
# Control characters used as sentinels for opening and closing quotation marks.
_OPENS, _CLOSES = "\x02", "\x03"
_REWRITES = (
    (rf"[{_OPENS}{_CLOSES}]", " "),
    (r"""(?:^|[\s(\[:])["'“‘]|[„«]""", f" {_OPENS} "),
    (r"""["“”»]|['’](?:$|[\s.,;:!?)])""", f" {_CLOSES} "),
    (rf"[^\pL\pN\pM \n*@${_OPENS}{_CLOSES}]+", " "),
    (r"[*@$]+(?:\s|$)", " "),
    (r"(?:^|\s)\*+", " "),
)


@dataclass(frozen=True)
class Lexicon:
    """Lowercase abusive terms, plus an allowlist of ``innocent`` words that only resemble them.

    ``weights[term][k]`` is the probability (below 1) that a word at edit distance k from the term is abusive. If
    ``typical_words`` is set, the weights are calibrated to texts of that length, since longer texts are more likely
    to contain spurious matches. ``bar`` is the evidence, in bits, at which a text scores 0.5.
    """

    weights: Mapping[str, tuple[float, ...]]
    innocent: frozenset[str] = frozenset()
    typical_words: float | None = None
    bar: float = 1.0

    @classmethod
    def of_terms(
        cls,
        terms: Collection[str],
        innocent: Collection[str] = (),
        severity: float = 0.95,
    ) -> "Lexicon":
        """Build a lexicon from word lists. Use ``gustline.llm.lexicon.learn_lexicon`` to learn one from labels."""
        weights = tuple(severity * multiplier for multiplier in SPELLING_PRIOR)
        return cls(
            {term.lower(): weights for term in sorted(terms)},
            frozenset(map(str.lower, innocent)),
        )


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a struct of the ``score`` (0 to 1), its ``evidence``, and the ``terms`` matched in the whole text.

    Each distinct term counts once, at its highest context-adjusted weight: a weight w adds ``-log2(1 - w)`` bits
    of evidence. Quoting or reporting a term lowers its weight, and directing it at the reader raises it.
    Null and empty texts score 0.01, like any text with no matches.
    """

    @F.arrow_udf("score double, evidence double, terms array<string>")
    def toxicity_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = FuzzyTrie(list(lexicon.weights))
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _score_texts(texts[span], lexicon, trie)
                    for span in slice_by_bytes(texts, BATCH_BYTES)
                ]
            )

    return toxicity_of(to_valid_utf8(text))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged. Each row is scored on its text alone."""
    return docs.filter(toxicity("text", lexicon)["score"] < threshold)


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, stripping punctuation but keeping quotation marks as separate tokens."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _REWRITES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return split_words(texts)


def find_term_matches(
    words: pa.Array, trie: FuzzyTrie, allowlist: Collection[str]
) -> np.ndarray:
    """Return a three-row array of matched word positions, edit distances and term IDs. Numbers never match."""
    tokens = words.to_numpy(zero_copy_only=False)
    matches = [
        (position, *match)
        for position, match in enumerate(map(trie.match, tokens))
        if match
        and tokens[position] not in allowlist
        and any(map(str.isalpha, tokens[position]))
    ]
    return np.array(matches, np.int64).reshape(-1, 3).T


def is_quoted(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    """Return whether each position lies between an opening and a closing quote, both within ``_QUOTE_WINDOW``."""
    quotes = _find_word_positions(words, [_OPENS, _CLOSES])
    is_opening = np.isin(quotes, _find_word_positions(words, [_OPENS]))
    paired = np.flatnonzero(
        is_opening[:-1]
        & ~is_opening[1:]
        & (words.rows[quotes[:-1]] == words.rows[quotes[1:]])
    )
    starts = np.append(quotes[paired], len(words.rows))
    ends = np.append(quotes[paired + 1], len(words.rows))
    nearest = np.searchsorted(ends, positions)
    return (
        (starts[nearest] <= positions)
        & (positions - starts[nearest] <= _QUOTE_WINDOW)
        & (ends[nearest] - positions <= _QUOTE_WINDOW)
    )


def _find_word_positions(words: TokenizedTexts, targets: list[str]) -> np.ndarray:
    is_target = pc.is_in(
        words.distinct, pa.array(targets, words.distinct.type)
    ).to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_target[words.codes])


def _has_cue(
    words: TokenizedTexts, positions: np.ndarray, cues: list[str]
) -> np.ndarray:
    starts = np.maximum(
        positions - _CUE_WINDOW,
        np.searchsorted(words.rows, words.rows[positions], "left"),
    )
    ends = np.minimum(
        positions + _CUE_WINDOW + 1,
        np.searchsorted(words.rows, words.rows[positions], "right"),
    )
    cue_positions = _find_word_positions(words, cues)
    return np.searchsorted(cue_positions, starts) < np.searchsorted(cue_positions, ends)


def _adjust_weights_for_context(
    words: TokenizedTexts, positions: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    quoted = is_quoted(words, positions)
    addresses_reader = ~quoted & _has_cue(words, positions, ADDRESSING_WORDS)
    discount = np.where(quoted, _QUOTED, 1.0) * np.where(
        _has_cue(words, positions, REPORTING_WORDS), _REPORTED, 1.0
    )
    return np.where(addresses_reader, 1 - (1 - weights) ** 2, weights * discount)


def _score_texts(texts: pa.Array, lexicon: Lexicon, trie: FuzzyTrie) -> pa.StructArray:
    words = tokenize(texts)
    terms = list(lexicon.weights)
    matched_codes, edit_distances, matched_terms = find_term_matches(
        words.distinct, trie, lexicon.innocent
    )
    term_by_code = np.full(len(words.distinct), -1)
    weight_by_code = np.zeros(len(words.distinct))
    term_by_code[matched_codes] = matched_terms
    weight_by_code[matched_codes] = [
        lexicon.weights[terms[term_id]][distance]
        for term_id, distance in zip(matched_terms, edit_distances)
    ]

    positions = np.flatnonzero((term_by_code >= 0)[words.codes])
    rows = words.rows[positions]
    term_ids = term_by_code[words.codes[positions]]
    weights = weight_by_code[words.codes[positions]]
    if lexicon.typical_words:
        length_ratio = np.maximum(
            np.bincount(words.rows)[rows] / lexicon.typical_words, _SHORTEST
        )
        weights = weights / (weights + (1 - weights) * length_ratio)
    weights = _adjust_weights_for_context(words, positions, weights)
    order = np.lexsort((-weights, term_ids, rows))
    top_matches = order[run_starts(rows[order], term_ids[order])]

    evidence = np.zeros(len(texts))
    np.subtract.at(
        evidence,
        rows[top_matches],
        np.log2(1 - np.minimum(weights[top_matches], _SUREST)),
    )
    scores = 1 / (1 + (1 / _BACKGROUND_RATE - 1) ** (1 - evidence / lexicon.bar))
    term_names = pa.array(terms, pa.string()).take(term_ids[top_matches])
    terms_per_text = to_list_array(
        term_names, np.bincount(rows[top_matches], minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores), pa.array(evidence), terms_per_text],
        ["score", "evidence", "terms"],
    )
