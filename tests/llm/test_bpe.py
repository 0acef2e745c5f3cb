import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from gustline.llm import bpe, queries
from tests.llm.support import create_df_with_conflicting_columns
from tests.support import create_df, physical_plan, sample_data_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "it's we'll I'M don't  two   spaces \n\n\ttabs \r\n end ",
    "naïve café \u00a0 x\u00a0 y\u0085 z\u2003 \u3000 é  é \x1c \x00",
    "日本語のテキスト、空白なし。" * 60,
    "😀👩‍👩‍👧 ½ ٣٤٥ 12345678901234567890",
    "<|endoftext|>",
    "a" * 511 + " " + "a" * 511 + " " + "ab" * 255,
    "the" * 7000,
    " " * 3000 + "=" * 3001,
    "many short words " * 100_000,
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return queries.default_vocabulary()


def to_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aeinst  '\n.1éß\u00a0語", k=rng.randrange(200)))
        for _ in range(300)
    ]
    rows = [*enumerate(texts), (3, "a"), (None, "no id")]
    encoded = bpe.encode(create_df_with_conflicting_columns(spark, rows), vocabulary)
    actual = encoded.withColumn(
        "decoded", bpe.decode(F.col("ids"), vocabulary)
    ).collect()
    assert len(actual) == len(rows)
    reference_encoding = to_tiktoken_encoding(vocabulary)
    text_by_id = dict(rows)
    for doc_id, ids, decoded in actual:
        text = text_by_id[doc_id] or ""
        assert (ids, decoded) == (
            reference_encoding.encode_ordinary(text),
            text.encode(),
        )


def test_handles_shuffled_ranks_and_cache_eviction(spark, monkeypatch):
    rng = random.Random(4)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(tokens)
    vocabulary = bpe.Vocabulary(
        {
            token: rank
            for rank, token in enumerate(tokens + [bytes([b]) for b in range(256)])
        }
    )
    texts = ["".join(rng.choices("aaabbb ", k=60)) for _ in range(200)] + [
        "".join(rng.choices("ab", k=2000))
    ]
    monkeypatch.setattr(bpe, "_BATCH_BYTES", 1000)
    encoded = bpe.encode(
        create_df_with_conflicting_columns(spark, list(enumerate(texts))),
        vocabulary,
        memo_bytes=4000,
    )
    assert [ids for _, ids in sorted(encoded.collect())] == to_tiktoken_encoding(
        vocabulary
    ).encode_ordinary_batch(texts)

    ids_df = create_df(
        spark, [(None,), ([],), ([0, None, -1, 9999, 1],)], "ids array<int>"
    )
    decoded = ids_df.select(bpe.decode(F.col("ids"), vocabulary)).collect()
    assert decoded == [(None,), (b"",), (tokens[0] + tokens[1],)]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary({b"a": 0})


def test_sample_data_round_trips_without_shuffle(spark, vocabulary):
    data_dir = sample_data_path("sf0.001")
    reference_encoding = to_tiktoken_encoding(vocabulary)
    result = queries.bpe_round_trip(spark, data_dir)
    assert "- Exchange " not in physical_plan(result)
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for doc_id, *digests in result.collect():
        ids, text = reference_encoding.encode_ordinary(texts[doc_id]), texts.pop(doc_id)
        assert digests == [
            len(ids),
            *(
                hashlib.sha256(s.encode()).hexdigest()
                for s in (",".join(map(str, ids)), text)
            ),
        ]
    assert not texts
