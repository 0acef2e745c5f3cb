"""Tests for the predefined corpus queries and the pipeline on synthetic and empty tables."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gustline.llm import queries
from tests.llm.support import random_text
from tests.support import create_arrow_table

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint",
    queries.shard_assignments: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint",
}


def write_corpus(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), ddl),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path))
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    assert result.collect() == []


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = [random_text(rng, 60) for _ in range(60)]
    # The insult is synthetic test data.
    rejected_texts = [f"{random_text(rng, 60)} nincompoop" for _ in range(15)] + [
        "too short",
        None,
        clean_texts[7],
        f"{clean_texts[8]} more",
    ]
    texts = [
        text + "\nAll rights reserved." * (doc_id % 3 == 0)
        for doc_id, text in enumerate(clean_texts)
    ] + rejected_texts
    documents = [
        (doc_id, text, None, "ab"[doc_id % 2], None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, None, int(doc_id >= 60)) for doc_id in range(72)]
    data_dir = write_corpus(
        tmp_path, documents=documents + documents[:1], labels=labels
    )
    encoded = corpus_pipeline.run(spark, data_dir).collect()

    token_by_rank = {
        rank: token for token, rank in queries.default_vocabulary().ranks.items()
    }
    assert all(
        b"".join(map(token_by_rank.get, row.ids)).decode() == clean_texts[row.doc_id]
        for row in encoded
    )
    copies = Counter(row.doc_id for row in encoded)
    assert [copies[doc_id] for doc_id in range(len(texts))] == [2, 1] * 30 + [0] * len(
        rejected_texts
    )
