"""A BM25 index of benchmark items, used to detect contamination in batches of texts."""

import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    shiftright,
    size,
)

from shelfspark.llm.transcription import ChunkEncoder
from shelfspark.llm.wand import BlockMaxIndex
from shelfspark.llm.workers import map_texts
from shelfspark.operators.joins import lookup_join
from shelfspark.operators.ranking import running_totals
from shelfspark.storage import Scratch

K1, B = 1.2, 0.75

# Items are indexed in entries of at most WORDS_PER_ENTRY words. Passages start every PASSAGE_STRIDE
# words and overlap by WORDS_PER_ENTRY, so a copied entry is fully contained in at least one passage.
WORDS_PER_ENTRY = 64
PASSAGE_STRIDE = 128

# Maximum item words per index shard, unless a single item exceeds it: about 100 MB on an executor.
MAX_INDEX_WORDS = 1_000_000

# In scripts that are written without spaces, each character is tokenized as a word.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)
_WORD_CHARS = r"\p{L}\p{N}\p{M}"
_WORD_PATTERN = regex.compile(
    f"[[{_WORD_CHARS}]--[{_UNSPACED_SCRIPTS}]]+|[{_WORD_CHARS}]", regex.V1
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a document as leaking a benchmark item.

    A passage retrieves an entry if its BM25 score is at least ``min_score`` times the entry's
    self-match score. An item word is *matched* if it is part of an n-gram of length ``run_words``
    that also occurs in one of those passages. A leak must match at least ``min_words`` words, and
    either ``min_overlap`` of the item or ``min_question_overlap`` of its question. Both
    ``run_words`` and ``min_words`` are capped at the item's length.
    """

    min_score: float = 0.5
    run_words: int = 4
    min_words: int = 6
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8

    def __post_init__(self):
        if self.min_score <= 0 or self.run_words < 1:
            raise ValueError("min_score and run_words must be positive")


class Leak(NamedTuple):
    """A benchmark item found in a document, with its word overlap ratios."""

    item_id: int | str | None
    score: float
    overlap: float
    question_overlap: float
    answer_overlap: float


def words_of(text: str) -> list[str]:
    """Tokenize text into alphanumeric words after NFKC normalization and case folding."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


class BenchmarkIndex:
    """The items and postings of one benchmark shard."""

    def __init__(self, items: pa.Table, postings: pa.Table):
        postings = postings.sort_by([("item", "ascending"), ("entry", "ascending")])
        terms = postings["term"].combine_chunks().dictionary_encode()
        item_idx = pc.index_in(postings["item"], items["item"]).to_numpy()
        is_entry_start = (np.diff(item_idx, prepend=-1) != 0) | (
            np.diff(postings["entry"], prepend=-1) != 0
        )
        self._postings = BlockMaxIndex(
            terms.indices.to_numpy(),
            np.cumsum(is_entry_start) - 1,
            postings["weight"].to_numpy(),
        )
        self._entry_item = item_idx[is_entry_start]
        self._term_numbers = {
            term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())
        }
        self._item_ids = items["item_id"].to_pylist()
        self._item_terms = pc.index_in(
            pc.list_flatten(items["words"]), terms.dictionary
        ).to_numpy()
        self._item_bounds = np.concatenate([[0], np.cumsum(items["n_words"])])
        self._question_words = items["question_words"].to_numpy()

    @cached_property
    def _transcribe(self) -> ChunkEncoder:
        return ChunkEncoder(partial(_encode_word_ids, self._term_numbers), np.int32)

    def leaks(self, texts: Sequence[str], criteria: LeakCriteria) -> list[list[Leak]]:
        """Return the verified leaks for each text."""
        term_ids, text_offsets = self._transcribe(texts)
        # Start a new passage for each text so that no passage spans two texts.
        passage_offsets = np.concatenate(
            [[0], np.cumsum(np.diff(text_offsets) // PASSAGE_STRIDE + 1)]
        )
        in_vocab_positions = np.flatnonzero(term_ids >= 0)
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(in_vocab_positions, text_offsets)),
        )
        passage_idx, word_offset = np.divmod(
            in_vocab_positions - text_offsets[text_indices], PASSAGE_STRIDE
        )
        in_overlap = (passage_idx > 0) & (word_offset < WORDS_PER_ENTRY)
        passage_idx += passage_offsets[text_indices]
        hits = self._postings.search(
            np.concatenate([passage_idx, passage_idx[in_overlap] - 1]),
            term_ids[
                np.concatenate([in_vocab_positions, in_vocab_positions[in_overlap]])
            ],
            criteria.min_score,
        )

        candidates = defaultdict(dict)
        for passage_idx, entry_idx, score in hits:
            text_idx = np.searchsorted(passage_offsets, passage_idx, "right") - 1
            start = (
                text_offsets[text_idx]
                + (passage_idx - passage_offsets[text_idx]) * PASSAGE_STRIDE
            )
            scores = candidates[text_idx, self._entry_item[entry_idx]]
            scores[start] = max(score, scores.get(start, 0))
        leaks_by_text = [[] for _ in texts]
        for (text_idx, item_idx), scores in candidates.items():
            clipped_ids = term_ids[: text_offsets[text_idx + 1]]
            passages = [
                clipped_ids[start : start + PASSAGE_STRIDE + WORDS_PER_ENTRY]
                for start in scores
            ]
            leaks_by_text[text_idx] += self._verified(
                item_idx, passages, max(scores.values()), criteria
            )
        return leaks_by_text

    def _verified(
        self,
        item_idx: int,
        passages: list[np.ndarray],
        score: float,
        criteria: LeakCriteria,
    ) -> list[Leak]:
        term_ids = self._item_terms[
            self._item_bounds[item_idx] : self._item_bounds[item_idx + 1]
        ]
        ngram_size = min(criteria.run_words, len(term_ids))
        passage_ngrams = {
            ngram for passage in passages for ngram in _runs(passage, ngram_size)
        }
        match_mask = np.zeros(len(term_ids), bool)
        for start, ngram in enumerate(_runs(term_ids, ngram_size)):
            if ngram in passage_ngrams:
                match_mask[start : start + ngram_size] = True
        if match_mask.sum() < min(criteria.min_words, len(term_ids)):
            return []
        masks = match_mask, *np.split(match_mask, [self._question_words[item_idx]])
        overlap, question_overlap, answer_overlap = (
            mask.sum() / max(len(mask), 1) for mask in masks
        )
        if (
            overlap < criteria.min_overlap
            and question_overlap < criteria.min_question_overlap
        ):
            return []
        return [
            Leak(
                self._item_ids[item_idx],
                score,
                overlap,
                question_overlap,
                answer_overlap,
            )
        ]


def _encode_word_ids(numbers: dict[str, int], text: str) -> bytes:
    return array("i", [numbers.get(word, -1) for word in words_of(text)]).tobytes()


def _runs(term_ids: np.ndarray, ngram_size: int) -> Iterator[tuple[int, ...]]:
    term_ids = term_ids.tolist()
    return zip(*(term_ids[offset:] for offset in range(ngram_size)))


def build_indexes(
    benchmark_df: DataFrame, words_per_shard: int = MAX_INDEX_WORDS
) -> Iterator[BenchmarkIndex]:
    """Yield one index per shard of ``words_per_shard`` words, or none if the benchmark has no words.

    Term weights are computed over the whole benchmark, so sharding does not affect the results.
    """
    with Scratch(benchmark_df.sparkSession, "benchmark") as scratch:
        items_df = scratch.keep(_tokenize_items(benchmark_df, words_per_shard), "items")
        shard_ids = sorted(
            row.part for row in items_df.select("part").distinct().collect()
        )
        if not shard_ids:
            return
        postings_df = scratch.keep(_postings(items_df), "postings")
        for shard_id in shard_ids:
            yield BenchmarkIndex(
                *(
                    df.filter(col("part") == shard_id).toArrow()
                    for df in (items_df, postings_df)
                )
            )


def _tokenize_items(benchmark_df: DataFrame, words_per_shard: int) -> DataFrame:
    """Return distinct items tokenized into ``words``; the first ``question_words`` form the question."""

    def tokenize_batch(texts: list[str]) -> list[list[str]]:
        return list(map(words_of, texts))

    tokenize = partial(
        map_texts, benchmark_df.sparkSession, tokenize_batch, "array<string>"
    )
    if "text" in benchmark_df.columns:
        items_df = benchmark_df.select(
            "item_id", tokenize("text").alias("words")
        ).withColumn("question_words", expr("size(words) - size(words) DIV 4"))
    else:
        items_df = benchmark_df.select(
            "item_id", tokenize("question").alias("q"), tokenize("answer").alias("a")
        )
        items_df = items_df.selectExpr(
            "item_id", "concat(q, a) AS words", "size(q) AS question_words"
        )
    items_df = items_df.distinct().select(
        "*",
        size("words").alias("n_words"),
        lit(0).alias("all"),
        F.hash("*").alias("draw"),
    )
    order_cols = ["draw", "item_id", "words", "question_words"]
    with_offsets_df = running_totals(
        items_df, ["all"], order_cols, shiftright("draw", 22), ["n_words"]
    )
    # Each non-empty item has a unique word offset, which doubles as its surrogate key.
    return with_offsets_df.filter("n_words > 0").selectExpr(
        "item_id",
        "words",
        "n_words",
        "question_words",
        "n_words_before AS item",
        f"n_words_before DIV {words_per_shard} AS part",
    )


def _postings(items: DataFrame) -> DataFrame:
    """Compute the BM25 weight per entry and term, normalized by the entry's self-match score."""
    # The answer can dominate an item's weight, so also index the question separately.
    segments_sql = """
        if(question_words > 0 AND question_words < n_words,
           array(words, slice(words, 1, question_words)), array(words))"""
    num_chunks_sql = f"int(ceil(size(stretch) / {WORDS_PER_ENTRY}))"
    chunks_sql = f"""
        transform(sequence(0, {num_chunks_sql} - 1), piece -> slice(
            stretch,
            int(size(stretch) * bigint(piece) DIV {num_chunks_sql}) + 1,
            int(ceil(size(stretch) / {num_chunks_sql}))))"""
    entries_df = items.selectExpr(
        "part",
        "item",
        f"posexplode(flatten(transform({segments_sql}, stretch -> {chunks_sql}))) AS (entry, words)",
    ).withColumn("length", size("words"))
    entry_count, mean_length = entries_df.agg(count("*"), avg("length")).first()

    terms_df = entries_df.withColumn("term", explode("words"))
    term_freqs_df = terms_df.groupBy("part", "item", "entry", "length", "term").agg(
        count("*").alias("tf")
    )
    idf = log1p((entry_count - count("*") + 0.5) / (count("*") + 0.5))
    length_norm = K1 * (1 - B + B * col("length") / mean_length)
    weight = col("idf") * col("tf") * (K1 + 1) / (col("tf") + length_norm)
    self_match_score = F.sum(weight).over(Window.partitionBy("item", "entry"))
    return lookup_join(
        term_freqs_df, term_freqs_df.groupBy("term").agg(idf.alias("idf")), "term"
    ).select(
        "part", "item", "entry", "term", (weight / self_match_score).alias("weight")
    )
