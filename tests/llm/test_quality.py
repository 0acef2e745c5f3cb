import random
import re
from collections import Counter

from gustline.llm.quality import clean_documents, evaluate_quality
from tests.llm.support import (
    DOCS_WITH_SOURCE_SCHEMA,
    create_df_with_conflicting_columns,
    random_text,
    words,
)
from tests.support import rows_of

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(11)
    texts = [
        None,
        "",
        " \n \n ",
        "a a a a a",
        "a a a a a a",
        "x\nx\r\nx \nx\n\n",
        "😀 é\u00a0é #*$%&|<>\x0bz",
    ]
    texts += [
        f"a b c d e {random_text(rng, filler_length)} a b c d e"
        for filler_length in (39, 40)
    ]
    texts += [
        "ab c d e f a bc d e f",
        random_text(rng, 100_000, 12),
        "line of text\n" * 20_000,
    ]
    fragments = ["a "] * 9 + ["b "] * 5 + ["\n"] * 3 + ["A ", "# "]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    quality_df = evaluate_quality(
        create_df_with_conflicting_columns(
            spark,
            [(doc_id, text, None) for doc_id, text in enumerate(texts)],
            DOCS_WITH_SOURCE_SCHEMA,
        )
    )
    assert rows_of(quality_df.select(BASE_COLUMNS)) == [
        (doc_id, *expected_base_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, as_if_huge
):
    rng = random.Random(12)
    boilerplate = random_text(rng, 60)
    duplicate_text = random_text(rng, 30)
    bodies = [random_text(rng, 30) for _ in range(6)]
    rows = [
        (doc_id, f"{bodies[doc_id]}\n\n {boilerplate.upper()}\t\nend {doc_id}", None)
        for doc_id in range(4)
    ]
    rows += [
        (4, f"{boilerplate}\n{random_text(rng, 12)}", None),
        (5, f"{boilerplate}\n{bodies[5]}", "other"),
        (6, None, None),
    ]
    rows += [(doc_id, duplicate_text, "other") for doc_id in range(10, 20)] + [
        (None, duplicate_text, None),
        rows[0],
    ]
    docs = create_df_with_conflicting_columns(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    expected = [
        (None, duplicate_text),
        *((doc_id, f"{bodies[doc_id]}\n\nend {doc_id}") for doc_id in (0, 0, 1, 2, 3)),
    ]
    assert rows_of(cleaned.select("doc_id", "text")) == [
        *expected,
        rows[5][:2],
        *((n, duplicate_text) for n in range(10, 20)),
    ]
