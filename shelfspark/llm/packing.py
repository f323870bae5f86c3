"""Split documents into training sequences whose lengths are powers of two.

Based on Pouransari et al., "Dataset decomposition" (NeurIPS 2024). A document yields as many
full-length sequences as possible, then one per set bit of the remaining length. Sequences of equal
length form a bucket and are batched together, so none crosses a document boundary or needs padding.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, when, xxhash64

from shelfspark.llm.encoding import TOKEN_ID_BYTES, Encoder, serialize_token_ids
from shelfspark.llm.numbering import add_row_numbers
from shelfspark.llm.vocabulary import broadcast_tokenizer
from shelfspark.llm.worker_memory import cached_per_operator
from shelfspark.llm.workers import map_texts

MAX_LENGTH = 4096
TOKENS_PER_BATCH = 1 << 19
SEED = 42


def binary_chunk_spans(num_tokens: int, max_length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each chunk of a document, longest first."""
    start = 0
    while start < num_tokens:
        length = min(max_length, 1 << (num_tokens - start).bit_length() - 1)
        yield start, length
        start += length


def chunk_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Tokenize documents and return one row per chunk: ``doc_id, start, length, doc_tokens, ids``.

    ``eos_token_id`` is appended to each document, and every token belongs to exactly one chunk.
    ``ids`` is binary, with four little-endian bytes per token ID. A null or empty text yields one
    chunk containing only the EOS token, and duplicate rows yield duplicate chunks. There is no
    limit on text length. Other columns are ignored, and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    definition = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def split_into_chunks(ids: bytes) -> list[tuple[int, int, int, bytes]]:
        num_tokens = len(ids) // TOKEN_ID_BYTES
        return [
            (
                start,
                length,
                num_tokens,
                ids[start * TOKEN_ID_BYTES : (start + length) * TOKEN_ID_BYTES],
            )
            for start, length in binary_chunk_spans(num_tokens, max_length)
        ]

    def chunk_batch(texts: list[str]) -> list[list]:
        eos_bytes = serialize_token_ids([eos_token_id])
        return [
            split_into_chunks(ids + eos_bytes)
            for ids in _get_encoder(definition.value)(texts)
        ]

    return_type = (
        "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"
    )
    return docs_df.select(
        "doc_id", inline(map_texts(docs_df.sparkSession, chunk_batch, return_type))
    )


def bucket_sequences(
    chunks_df: DataFrame, tokens_per_batch: int = TOKENS_PER_BATCH, seed: int = SEED
) -> DataFrame:
    """Map each chunk to a sequence, adding or replacing ``sequence_id, offset, batch_id``.

    Sequence IDs are consecutive from 0, ordered by ascending bucket length and in seeded random
    order within a bucket. A batch holds consecutive sequences from one bucket, totalling
    ``tokens_per_batch`` tokens; a bucket's last batch may be smaller. ``offset`` is always 0
    because each chunk fills its sequence.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset", "batch_id")
    order_by = [xxhash64(lit(seed), "doc_id", "start", "doc_tokens"), "doc_id", "start"]
    numbered = add_row_numbers(
        chunks_df, "sequence_id", order_by, section=col("length")
    )
    batch_id = lit(None).cast("bigint")
    first_sequence_id = 0
    first_batch_id = 0
    for length, bucket_size in sorted(numbered.section_sizes.items()):
        batch_size = max(1, tokens_per_batch // length)
        bucket_batch_id = expr(
            f"(sequence_id - {first_sequence_id}) DIV {batch_size} + {first_batch_id}"
        )
        batch_id = when(col("length") == length, bucket_batch_id).otherwise(batch_id)
        first_sequence_id += bucket_size
        first_batch_id += -(-bucket_size // batch_size)
    return numbered.rows.withColumns(
        {"offset": lit(0).cast("bigint"), "batch_id": batch_id}
    )


@cached_per_operator
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)
