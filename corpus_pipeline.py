"""Corpus pipeline from raw documents to token ids: filter toxicity, clean, deduplicate, mix sources and tokenize.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed
as Parquet in the shared directory and read back, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import bpe, mixing
from gustline.llm.batches import set_default_arrow_batch_size
from gustline.llm.near_duplicates import drop_near_duplicates
from gustline.llm.quality import clean_documents
from gustline.llm.queries import (
    MIX_BUDGET,
    default_vocabulary,
    build_mix_plan,
    read_table,
    train_lexicon,
)
from gustline.llm.toxicity import drop_toxic
from gustline.workspace import new_folder_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labelled documents in ``sf_dir``."""
    set_default_arrow_batch_size(spark)
    return drop_toxic(docs, train_lexicon(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of five-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. A document sampled twice yields two rows."""
    return mixing.sample_mix(
        docs, build_mix_plan(mixing.document_sizes(docs)), MIX_BUDGET
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning ``doc_id``, token ``ids`` and ``n_tokens``."""
    return bpe.encode(docs, default_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the stored token ids."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
