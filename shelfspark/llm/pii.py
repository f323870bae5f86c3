"""Detect and mask personally identifiable information (PII) with regexes and a trained tagger.

Texts are processed map-side, without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, length, when, xxhash64

from shelfspark.errors import InputError
from shelfspark.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from shelfspark.llm.pii_tagger import Tagger
from shelfspark.llm.workers import map_texts

MAX_TRAINING_ROWS = 5_000
MAX_TRAINING_CHARS = 2_000

_MAX_BATCH_BYTES = 2 << 20


def train_tagger(
    labelled_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> Tagger:
    """Train the tagger on ``text`` and its ``spans``, an array of ``kind, start, end`` structs.

    Training runs on the driver. Rows with nulls or texts longer than ``max_chars`` characters are
    dropped, and at most ``max_rows`` of the rest are sampled by hash.
    """
    valid_df = (
        labelled_df.select("text", "spans").dropna().filter(length("text") <= max_chars)
    )
    rows = valid_df.orderBy(xxhash64("text", "spans")).limit(max_rows).collect()
    spans = [
        [
            Span(span.kind, span.start, span.end)
            for span in row.spans
            if span and None not in span
        ]
        for row in rows
    ]
    if not any(spans):
        raise InputError("the labelled texts hold no personal data to learn from")
    return Tagger.fit([row.text for row in rows], spans)


def detect_pii(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for every row, including duplicates.

    Each span has ``kind, start, end, by_pattern``, with offsets in code points. The result includes
    all regex spans and any tagger spans they do not fully cover. Spans are ordered by kind, with
    regex kinds first, and then by start. Null and empty texts have no spans. There is no limit on
    text or line length. Other columns are ignored, and empty input returns no rows.
    """
    kinds = list(dict.fromkeys([*PATTERN_KINDS, *tagger.kinds]))

    def detect_batch(texts: list[str]) -> list[list[tuple]]:
        return [
            sorted(
                [(*span, True) for span in pattern_spans]
                + [(*span, False) for span in tagger_spans],
                key=lambda span: (kinds.index(span[0]), span[1:]),
            )
            for pattern_spans, tagger_spans in _find_pattern_and_tagger_spans(
                texts, tagger
            )
        ]

    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
    )
    spans = map_texts(
        docs_df.sparkSession, detect_batch, return_type, slice_bytes=_MAX_BATCH_BYTES
    )
    return docs_df.select("doc_id", spans.alias("spans"))


def mask_pii(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and take the first span's kind.
    Null texts stay null, and ``n_chars`` is recomputed if the column exists.
    """

    def mask_batch(texts: list[str]) -> list[str]:
        detections = _find_pattern_and_tagger_spans(texts, tagger)
        return [
            _mask_spans(text, pattern_spans + tagger_spans)
            for text, (pattern_spans, tagger_spans) in zip(texts, detections)
        ]

    masked_text = map_texts(
        docs_df.sparkSession, mask_batch, "string", slice_bytes=_MAX_BATCH_BYTES
    )
    docs_df = docs_df.withColumn("text", when(isnotnull("text"), masked_text))
    if "n_chars" in docs_df.columns:
        return docs_df.withColumn("n_chars", length("text").cast("bigint"))
    return docs_df


def _find_pattern_and_tagger_spans(
    texts: Sequence[str], tagger: Tagger
) -> Iterator[tuple[list[Span], list[Span]]]:
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        if pattern_spans := find_pattern_spans(text):
            covered = bytearray(len(text))
            for _, start, end in pattern_spans:
                covered[start:end] = b"\1" * (end - start)
            tagger_spans = [
                span for span in tagger_spans if not all(covered[span.start : span.end])
            ]
        yield pattern_spans, tagger_spans


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, last_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= last_end:
            parts += text[last_end:start], f"[{kind.upper()}]"
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
