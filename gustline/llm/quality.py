"""Quality filters for in-document repetition and per-host boilerplate, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import evaluate_once, exact_column
from gustline.llm.columns import bind, to_valid_utf8, unwrap_row, words_of, wrap_row
from gustline.operators.skew import lookup
from gustline.workspace import materialize

SYMBOLS = "[#*$%&|<>]"
_ROW_KEY = ["doc_id", "host_key", "text_key"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or if over ``max_repeat_percent`` of
    them are in repeated n-grams of ``window`` words. A line is boilerplate if it appears in more than
    ``max_line_documents`` distinct texts of a host, and in more than ``max_line_percent`` of them. A document is
    also rejected if boilerplate removal leaves fewer than ``min_words`` words, or under ``min_left_percent`` of them.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: float = 20
    max_line_documents: int = 4
    max_line_percent: float = 0.5
    min_left_percent: float = 20


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for every row of ``docs``. ``host`` names the host column.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and ``SYMBOLS`` matches.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words in repeated n-grams, including the first occurrence.
    - ``base_failed``, ``kept``: whether it fails the base rules; whether it passes them and the boilerplate check.
    - ``removed_lines``, ``words_left``: 0-based boilerplate line numbers, and the remaining word count.

    Lines are lowercased and whitespace-normalized for comparison across documents. Exact duplicates of a text count
    as one document, so they never turn each other's lines into boilerplate. A null text is treated as empty and
    fails. Null is treated as a regular host, null and duplicate ids pass through, and other columns are ignored.
    """
    return _evaluate_rules(docs, host, rules).drop("host_key", "text_key")


def clean_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all columns and with boilerplate removed from ``text``."""
    changes = _evaluate_rules(docs, host, rules).filter(
        "NOT kept OR size(removed_lines) > 0"
    )
    changes = materialize(changes.select(*_ROW_KEY, "kept", "removed_lines").distinct())
    valid_docs = lookup(
        wrap_row(docs, **_row_key(host)), changes, _ROW_KEY, "left"
    ).filter("kept IS NOT FALSE")

    def remove_boilerplate(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    cleaned = F.when(
        F.col("kept"),
        bind(F.split(to_valid_utf8("row.text"), "\n"), remove_boilerplate),
    )
    return unwrap_row(valid_docs, text=cleaned.otherwise(F.col("row.text")))


def _row_key(host: str) -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id").cast("bigint"),
        "host_key": F.xxhash64(exact_column(host).cast("string")),
        "text_key": F.xxhash64(F.col("text").cast("string")),
    }


def _evaluate_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    metrics = materialize(_compute_text_metrics(docs, host, rules.window))
    lines = metrics.select(
        *_ROW_KEY, F.posexplode("line_keys").alias("number", "line_key")
    ).dropna(subset="line_key")
    boilerplate = lookup(
        lines,
        _find_boilerplate_lines(lines, metrics, rules),
        ["host_key", "line_key"],
        "semi",
    )
    removed = boilerplate.groupBy(*_ROW_KEY).agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )

    n_words = F.col("n_words")
    words_left = F.col("words_left")
    removed_lines = F.coalesce("removed", F.array().cast("array<int>"))
    joined = lookup(
        metrics.drop("line_keys"), materialize(removed), _ROW_KEY, "left"
    ).withColumn(
        "words_left",
        F.aggregate(
            removed_lines, n_words, lambda acc, i: acc - F.col("line_sizes")[i]
        ),
    )
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = (words_left < rules.min_words) | (
        100 * words_left < rules.min_left_percent * n_words
    )
    return joined.select(
        *_ROW_KEY,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        removed_lines.alias("removed_lines"),
        "words_left",
    )


def _compute_text_metrics(docs: DataFrame, host: str, ngram_size: int) -> DataFrame:
    """Compute the per-document metrics that the rules need, in a single pass with no shuffle."""
    text = F.col("text")
    lines = F.col("lines")
    line_words = F.col("line_words")
    tokenized = (
        docs.select(
            *(column.alias(name) for name, column in _row_key(host).items()),
            to_valid_utf8("text").alias("text"),
        )
        .withColumn("lines", F.split(text, "\n"))
        .select("*", evaluate_once(line_words=F.transform(lines, words_of)))
    )

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    def hash_line(words: Column) -> Column:
        return F.when(F.size(words) > 0, F.xxhash64(F.lower(F.array_join(words, " "))))

    counts = {
        "n_words": F.aggregate(
            line_words, F.lit(0), lambda acc, words: acc + F.size(words)
        ),
        "word_chars": F.length(F.array_join(F.flatten(line_words), "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": bind(
            F.filter(lines, lambda _, i: F.size(line_words[i]) > 0), count_duplicates
        ),
        "n_repeat_words": bind(
            F.flatten(line_words),
            lambda words: _count_repeated_words(words, ngram_size),
        ),
    }
    return tokenized.select(
        *_ROW_KEY,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        F.transform(line_words, hash_line).alias("line_keys"),
        F.transform(line_words, F.size).alias("line_sizes"),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. Sorting the n-gram hashes keeps this efficient on long texts."""
    n_ngrams = F.size(words) - (ngram_size - 1)
    ngrams = F.arrays_zip(
        *(F.slice(words, offset + 1, n_ngrams) for offset in range(ngram_size))
    )

    def find_repeated_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["hash"] == F.get(ordered, i - 1)["hash"]) | (
                entry["hash"] == F.get(ordered, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(ngram_size)),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    def count_repeats(hashes: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_distinct = F.size(F.array_distinct(hashes)) == n_ngrams
        return F.when(all_distinct, 0).otherwise(
            bind(bind(ordered, find_repeated_starts), count_covered_words)
        )

    return F.when(
        n_ngrams > 1,
        bind(F.transform(ngrams, lambda ngram: F.xxhash64(ngram)), count_repeats),
    ).otherwise(0)


def _find_boilerplate_lines(
    lines: DataFrame, metrics: DataFrame, rules: QualityRules
) -> DataFrame:
    """Find each host's boilerplate lines. Distinct counts shuffle by text first, avoiding skew on a line or host."""
    host_counts = materialize(
        metrics.groupBy("host_key").agg(
            F.count_distinct("text_key").alias("host_texts")
        )
    )
    line_counts = lines.groupBy("host_key", "line_key").agg(
        F.count_distinct("text_key").alias("texts")
    )
    candidates = lookup(
        line_counts.filter(F.col("texts") > rules.max_line_documents),
        host_counts,
        ["host_key"],
    )
    boilerplate = candidates.filter(
        100 * F.col("texts") > rules.max_line_percent * F.col("host_texts")
    )
    return materialize(boilerplate.select("host_key", "line_key"))
