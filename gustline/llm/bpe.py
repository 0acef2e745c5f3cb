"""Byte-level byte-pair encoding (BPE) and decoding that matches the output of tiktoken.

Merging is the expensive step and words repeat, so each task indexes its distinct words in first-seen order and
encodes only those. Spark higher-order functions apply the merges to each word's bytes, looking up ranks in a literal
map. The task then expands each document's word indices into token ids. There is no shuffle or broadcast, so frequent
words cannot cause skew.
"""

import base64
import heapq
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.llm.batches import (
    split_batches,
    to_list_array,
    set_default_arrow_batch_size,
)
from gustline.llm.columns import bind, nested_literal, select_id_and_text

# The published pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each cell of the merge state packs three fields into one integer: the rank of merging a token with the next one,
# the token id, and its position.
_RANK_SHIFT, _ID_SHIFT = 36, 9
_NO_RANK = 2**62
_LONGEST_FOLD = 2**_ID_SHIFT - 1
_BATCH_BYTES = 4 * 2**20
_WORDS_PER_ROW = 256
# Larger tasks get a higher hit rate in the word cache.
_TASK_BYTES = 192 * 2**20
_NUMBERED_SCHEMA = pa.schema(
    {
        "words": pa.list_(pa.list_(pa.int32())),
        "known": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "first_words": pa.list_(pa.int32()),
        "numbers": pa.binary(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank, which is also the token id, and a pre-tokenization pattern.

    As with all published patterns, a space after a visible character must start a new word.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must rank all 256 bytes")

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file, where each line holds a Base64-encoded token, a space and its rank."""
        entries = (
            line.rsplit(b" ", 1)
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, memo_bytes: int = 64 * 2**20
) -> DataFrame:
    """Tokenize the full text of each row in ``docs``, returning ``doc_id`` and the token ``ids``.

    Null or empty text yields no ids. Null and duplicate ``doc_id`` values pass through, and other columns are
    ignored. There are no special tokens. To bound memory, a task resets its word cache once it exceeds
    ``memo_bytes``, which does not affect the result. Also calls ``set_default_arrow_batch_size`` to limit memory use.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(text_bytes / _TASK_BYTES),
    )
    index_words = partial(_index_words, vocabulary, memo_bytes)
    indexed = texts.coalesce(num_partitions).mapInArrow(
        index_words, from_arrow_schema(_NUMBERED_SCHEMA)
    )
    encoded = indexed.withColumn(
        "words", _encode_words(F.col("words"), vocabulary.ranks)
    )
    return encoded.mapInArrow(_expand_to_token_ids, "doc_id bigint, ids array<int>")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ``ids`` to bytes. A null array returns null; null or unknown ids are skipped."""
    tokens = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    # Only strings can be concatenated in linear time. These casts reinterpret the bytes without decoding them.
    token_table = nested_literal(tokens, "array<binary>").cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(token_table, token_id)), ""
    ).cast("binary")


def _encode_words(words: Column, ranks: Mapping[bytes, int]) -> Column:
    """Encode each word as token ids. An input word holds its bytes, or just its id if it is a single token."""
    # Spark map lookups are linear scans, so the literal is an array of small hash buckets. The bucket count is odd and
    # exceeds every id, so the bucket and right id determine the left id. Byte pairs use a direct lookup table.
    buckets = [{} for _ in range(max(ranks.values()) + 1 | 1)]
    byte_cells = [
        [_NO_RANK | ranks[bytes([byte])] << _ID_SHIFT] * 257 for byte in range(256)
    ]
    for token, rank in ranks.items():
        for split_pos in range(1, len(token)):
            if token[:split_pos] in ranks and token[split_pos:] in ranks:
                left = ranks[token[:split_pos]] << _ID_SHIFT
                right = ranks[token[split_pos:]] << _ID_SHIFT
                if len(token) == 2:
                    byte_cells[token[0]][token[1]] = rank << _RANK_SHIFT | left
                else:
                    buckets[((left << 8) + right) % len(buckets)][right] = (
                        rank << _RANK_SHIFT
                    )
    byte_pair_table = nested_literal(byte_cells, "array<array<bigint>>")

    def encode_all(rank_map: Column) -> Column:
        def lookup_rank(left_token: Column, right_token: Column) -> Column:
            bucket = rank_map[(F.shiftleft(left_token, 8) + right_token) % len(buckets)]
            return F.coalesce(bucket[right_token], F.lit(_NO_RANK))

        def encode_word(word: Column) -> Column:
            def init_cell(byte: Column, pos: Column) -> Column:
                return byte_pair_table[byte][
                    F.coalesce(F.get(word, pos + 1), F.lit(256))
                ] + (pos + 1)

            return F.when(
                F.size(word) > 1, _apply_merges(word, init_cell, lookup_rank)
            ).otherwise(word)

        return F.transform(words, encode_word)

    buckets_literal = nested_literal(
        [bucket or None for bucket in buckets], "array<map<string,bigint>>"
    )
    return bind(buckets_literal.cast("array<map<bigint,bigint>>"), encode_all)


def _apply_merges(word: Column, init_cell: Callable, lookup_rank: Callable) -> Column:
    """Merge the lowest-ranked pair of adjacent tokens, leftmost first, until no mergeable pair remains.

    The accumulator is a null sentinel followed by one packed cell per token. The minimum cell identifies the next
    merge, which updates that cell and its predecessor and shifts the remaining cells left.
    """

    def get_token_bits(cell: Column) -> Column:
        return cell.bitwiseAND(2**_RANK_SHIFT - 2**_ID_SHIFT)

    def merge(cells: Column, pos: Column, token: Column) -> Column:
        prev_cell = lookup_rank(get_token_bits(cells[pos - 1]), token) + cells[
            pos - 1
        ].bitwiseAND(2**_RANK_SHIFT - 1)
        merged_cell = (
            lookup_rank(token, get_token_bits(F.get(cells, pos + 2))) + token + pos
        )
        shifted_cells = F.transform(
            F.slice(cells, pos + 3, _LONGEST_FOLD), lambda cell: cell - 1
        )
        return F.concat(
            F.slice(cells, 1, pos - 1), F.array(prev_cell, merged_cell), shifted_cells
        )

    def merge_best_pair(cells: Column, _: Column) -> Column:
        def merge_if_ranked(min_cell: Column) -> Column:
            pos = min_cell.bitwiseAND(_LONGEST_FOLD).cast("int")
            rank = F.shiftright(min_cell, _RANK_SHIFT)
            merged = F.zip_with(
                F.array(pos),
                F.array(F.shiftleft(rank, _ID_SHIFT)),
                lambda a, b: merge(cells, a, b),
            )
            return F.when(min_cell < _NO_RANK, merged[0]).otherwise(cells)

        return bind(F.array_min(cells), merge_if_ranked)

    def extract_token_ids(cells: Column) -> Column:
        token_cells = F.slice(cells, 2, _LONGEST_FOLD)
        return F.transform(
            token_cells,
            lambda cell: F.shiftright(get_token_bits(cell), _ID_SHIFT).cast("int"),
        )

    initial_cells = F.concat(
        F.lit([None]).cast("array<bigint>"), F.transform(word, init_cell)
    )
    return F.aggregate(
        F.slice(word, 2, _LONGEST_FOLD),
        initial_cells,
        merge_best_pair,
        extract_token_ids,
    )


class _WordIndexer:
    """Assigns sequential indices to byte strings in first-seen order."""

    def __init__(self):
        self.known = pa.array([], pa.large_binary())

    def add(self, values: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        """Add ``values``, returning the index of each one and the distinct values not seen before."""
        encoded = values.dictionary_encode()
        positions = pc.index_in(self.known, encoded.dictionary).fill_null(-1).to_numpy()
        indices = np.full(len(encoded.dictionary), -1, np.int32)
        indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_values = encoded.dictionary.filter(indices < 0)
        indices[indices < 0] = len(self.known) + np.arange(len(new_values))
        self.known = pa.concat_arrays([self.known, new_values])
        return (
            indices[encoded.indices.to_numpy()],
            new_values.to_numpy(zero_copy_only=False).tolist(),
        )


def _index_words(
    vocabulary: Vocabulary, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For every few megabytes of text, yield rows of newly seen ``words`` followed by one row of word indices."""
    pretokenize = regex.compile(vocabulary.pattern).findall
    ranks = vocabulary.ranks
    words_by_chunk = None
    for batch in split_batches(batches, _BATCH_BYTES):
        if words_by_chunk is None:
            chunk_indexer = _WordIndexer()
            word_indexer = _WordIndexer()
            words_by_chunk = pa.array([], pa.list_(pa.int32()))
        chunks, doc_offsets = _split_chunks(batch["text"])
        chunk_indices, new_chunks = chunk_indexer.add(chunks)
        words = []
        word_offsets = [0]
        num_known = len(word_indexer.known)
        for chunk in new_chunks:
            chunk_words = map(str.encode, pretokenize(chunk.decode()))
            if len(chunk) > _LONGEST_FOLD:
                chunk_words = [
                    token
                    for word in chunk_words
                    for token in _split_long_word(word, ranks)
                ]
            words += chunk_words
            word_offsets.append(len(words))
        word_indices, new_words = word_indexer.add(pa.array(words, pa.large_binary()))
        words_by_chunk = pa.concat_arrays(
            [words_by_chunk, pa.ListArray.from_arrays(word_offsets, word_indices)]
        )
        indexed = words_by_chunk.take(chunk_indices)
        row_offsets = [*range(0, len(new_words), _WORDS_PER_ROW), len(new_words)]
        yield _build_indexed_batch(
            words=pa.ListArray.from_arrays(
                row_offsets, _to_initial_tokens(new_words, ranks)
            )
        )
        yield _build_indexed_batch(
            known=[num_known],
            doc_ids=to_list_array(batch["doc_id"], [len(batch)]),
            first_words=to_list_array(
                indexed.offsets.take(doc_offsets), [len(doc_offsets)]
            ),
            numbers=[indexed.values.to_numpy().tobytes()],
        )
        if chunk_indexer.known.nbytes + word_indexer.known.nbytes > limit:
            words_by_chunk = None


def _build_indexed_batch(**columns) -> pa.RecordBatch:
    """Build a batch, defaulting omitted lists to empty: Spark's Arrow writer is quadratic on runs of null lists."""
    num_rows = len(next(iter(columns.values())))

    def make_default(dtype: pa.DataType) -> pa.Array:
        return pa.repeat(
            pa.scalar({pa.int64(): None, pa.binary(): b""}.get(dtype, []), dtype),
            num_rows,
        )

    return pa.record_batch(
        [
            columns.get(field.name, make_default(field.type))
            for field in _NUMBERED_SCHEMA
        ],
        _NUMBERED_SCHEMA,
    )


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces that are guaranteed word boundaries, so the regex runs once per distinct chunk.

    Also returns chunk offsets: the index of each text's first chunk, followed by the total chunk count.
    """
    data = np.frombuffer(
        b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)), np.uint8
    )
    text_offsets = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
    space_positions = np.flatnonzero(data[2:] == ord(" ")) + 2
    # Split only after visible ASCII or a two-byte character at or above U+00C0, since neither can be whitespace.
    prev_byte = data[space_positions - 1]
    lead_byte = data[space_positions - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
        lead_byte >= 0xC3
    ) & (lead_byte <= 0xDF)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(offsets, text_offsets)


def _to_initial_tokens(words: list[bytes], ranks: Mapping[bytes, int]) -> pa.ListArray:
    """Convert each word to its byte values, or to its token id if it is in the vocabulary (as every single byte is)."""
    word_ranks = np.array([ranks.get(word, -1) for word in words], np.int64)
    word_bytes = [
        word if rank < 0 else b" " for word, rank in zip(words, word_ranks.tolist())
    ]
    offsets = np.cumsum([0, *map(len, word_bytes)], dtype=np.int32)
    ids = np.frombuffer(b"".join(word_bytes), np.uint8).astype(np.int32)
    ids[offsets[:-1][word_ranks >= 0]] = word_ranks[word_ranks >= 0]
    return pa.ListArray.from_arrays(offsets, ids)


def _expand_to_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand word indices into token ids. Rows must arrive in the order ``_index_words`` emitted them."""
    word_cache = []
    for batch in batches:
        word_cache = word_cache or [batch["words"][:0].flatten()]
        start = 0
        for end in np.flatnonzero(batch["known"].is_valid()):
            _, num_known, doc_ids, doc_offsets, word_indices = (
                column[end] for column in batch.columns
            )
            word_cache.append(batch["words"][start:end].flatten())
            word_cache = [
                pa.concat_arrays([word_cache[0][: num_known.as_py()], *word_cache[1:]])
            ]
            start = end + 1
            word_tokens = word_cache[0].take(
                np.frombuffer(word_indices.as_buffer(), np.int32)
            )
            ids = pa.ListArray.from_arrays(
                word_tokens.offsets.take(doc_offsets.values), word_tokens.values
            )
            yield pa.record_batch({"doc_id": doc_ids.values, "ids": ids})
            pa.default_memory_pool().release_unused()
        word_cache.append(batch["words"][start:].flatten())


def _split_long_word(data: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Split a word longer than ``_LONGEST_FOLD`` bytes into its final tokens, leaving shorter words intact.

    Merging with ``F.aggregate`` is quadratic in word length, so a megabyte without a space would never finish. This
    applies the same merges in the same order using a heap. Each resulting token is then treated as a word.
    """
    if len(data) <= _LONGEST_FOLD or data in ranks:
        return [data]
    end_by_start = {start: start + 1 for start in range(len(data))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(data[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, boundary, end))

    for boundary in range(1, len(data)):
        push_candidate(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [data[start:end] for start, end in end_by_start.items()]
