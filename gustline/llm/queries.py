"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import bpe, mixing, neighbours
from gustline.llm.columns import bind
from gustline.llm.language_model import LanguageModel
from gustline.llm.lexicon import learn_lexicon
from gustline.llm.near_duplicates import find_near_duplicates
from gustline.llm.quality import evaluate_quality
from gustline.llm.sharding import assign_shards
from gustline.llm.site_templates import extract_main_text
from gustline.llm.toxicity import THRESHOLD, Lexicon, toxicity
from gustline.llm.url_rules import ALLOW, BLOCK, apply_url_rules, rule_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
SHARDS = 40
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon learned from an 80% training split."""
    result = toxicity("text", train_lexicon(spark, data_dir))
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        result["score"].alias("score"),
        (result["score"] >= THRESHOLD).cast("int").alias("predicted"),
        F.size(result["terms"]).alias("n_terms"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 3:1:2 to 1.5 times the corpus size, sampling each document at most twice."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    mixed = mixing.with_copies(sizes, build_mix_plan(sizes), MIX_BUDGET)
    sampled_size = F.col("size") * F.col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "source",
        "copies",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and of the decoded bytes."""
    vocabulary = default_vocabulary()
    ids_csv = bind(
        F.to_json("ids").cast("binary"),
        lambda ids_json: F.substring(ids_json, 2, F.length(ids_json) - 2),
    )
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, percent=80
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page, removing the site template and other boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the longest rule that matches its URL. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rule_table(spark, URL_RULES)).drop("url")


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host
    FROM pages),
rules(verdict, suffix, prefix) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, host, path, suffix || prefix AS rule, coalesce(verdict, '{ALLOW}') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(suffix || prefix) DESC) = 1
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, repetitive or mostly their source's boilerplate."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.withColumn("n_removed_lines", F.size("removed_lines")).drop(
        "removed_lines"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = LanguageModel.train(docs.filter(~held_out), order=3)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.words.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 40 shards whose row counts differ by at most one."""
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    assigned = assign_shards(records, SHARDS)
    return assigned.select(
        *records.columns,
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def train_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labels, excluding the 20% held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS
    )


def default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE ranks from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.read(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
