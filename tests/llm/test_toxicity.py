"""Test noisy-OR scoring against its definition and trained models against held-out labels.

The toxic terms are made-up words inserted into synthetic text.
"""

import math
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from shelfspark.llm import noisy_or, queries, sentences, toxicity
from shelfspark.llm.corpus import load
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_intact,
    documents,
    sort_null_safe,
    generate_text,
    read_stored_rows,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import make_df, physical_plan, roc_auc

TOXIC_TERMS = ("zorblax", "zorblaxes", "zorblaxing", "quimwad", "mud duck")
BENIGN_TERMS = ("mud", "duck", "duck mud", "zorb")
MODEL = noisy_or.SentenceModel(
    {"<zorbl": 9.0, "<zorblue>": -9.0, "<mud><duck>": 5.0}, -6.0, 0.1
)


def generate_labeled_text(seed: int) -> tuple[str, list[str]]:
    """Return a synthetic text and its toxic sentences. Every fourth seed yields one such sentence."""
    rng = Random(seed)
    terms = [rng.choice(BENIGN_TERMS) for _ in range(rng.randint(2, 12))]
    if seed % 4 == 0:
        terms[rng.randrange(len(terms))] = rng.choice(TOXIC_TERMS)
    prefixes = [
        generate_text(seed * 20 + i, 8).replace(".", "") for i in range(len(terms))
    ]
    all_sentences = [f"{prefix} {term}." for prefix, term in zip(prefixes, terms)]
    return " ".join(all_sentences), [
        s for s, term in zip(all_sentences, terms) if term in TOXIC_TERMS
    ]


def labels(spark, rows):
    return make_df(
        spark, "doc_id bigint, toxic int", ({"doc_id": i, "toxic": t} for i, t in rows)
    )


@given(st.lists(st.sampled_from(["b" * 250, "?!", *"a  .\n。é"])).map("".join))
def test_sentence_spans_cover_all_non_whitespace(text):
    segments = [text[start:end] for start, end in sentences.find_sentence_spans(text)]
    assert "".join("".join(segments).split()) == "".join(text.split())
    assert not any("\n" in segment or ". " in segment for segment in segments)


@given(
    st.lists(
        st.sampled_from(
            ["Zorblax ", "z0rrrblax", "zorblue ", "mud ", "duck", " ", ". "]
        )
    )
)
def test_document_score_is_noisy_or_of_sentence_scores(words):
    text, p_clean = "".join(words), 1 - MODEL.leak
    for start, end in sentences.find_sentence_spans(text):
        normalized = sentences.normalize_text(text[start:end])
        logit = MODEL.bias + sum(
            w * normalized.count(feature) for feature, w in MODEL.weights.items()
        )
        probability = 1 / (1 + math.exp(-logit))
        p_clean *= 1 - probability * (probability >= noisy_or.NEGLIGIBLE_THRESHOLD)
    assert toxicity.score_texts(["mud", text, "duck"], MODEL)[1][0] == pytest.approx(
        1 - p_clean
    )


def test_gradient_matches_finite_differences_of_log_loss():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 3, (9, 4))
    text_ids = np.repeat([0, 1, 3], 3)
    sentence_ids, feature_ids = np.repeat(counts.nonzero(), counts[counts > 0], axis=1)
    bags = noisy_or.Bags(
        sentence_ids,
        feature_ids,
        text_ids,
        np.array([1, 0, 1, 0.5]),
        np.array([1, 2, 3, 4]),
    )

    def loss(parameters: np.ndarray) -> float:
        p_sentence_clean = 1 / (1 + np.exp(counts @ parameters[:4] + parameters[4]))
        p_no_leak = 1 / (1 + np.exp(parameters[5]))
        p_clean = p_no_leak * np.array(
            [p_sentence_clean[text_ids == i].prod() for i in range(4)]
        )
        log_likelihood = bags.labels * np.log(1 - p_clean) + (1 - bags.labels) * np.log(
            p_clean
        )
        return -bags.importance @ log_likelihood

    theta = rng.normal(-0.5, 0.5, 6)
    numerical_gradient = [
        (loss(theta + step) - loss(theta - step)) / 2e-6 for step in np.eye(6) * 1e-6
    ]
    assert bags.gradient(theta) == pytest.approx(numerical_gradient, abs=1e-5)


def test_learns_to_locate_toxic_sentences_from_noisy_document_labels(spark):
    docs = documents(
        spark, [(seed, generate_labeled_text(seed)[0]) for seed in range(800)]
    )
    noisy_labels = [(seed, int(seed % 4 == 0 or seed % 50 == 1)) for seed in range(600)]
    model = toxicity.train_toxicity_model(docs, labels(spark, noisy_labels))
    scored = toxicity.score_toxicity(docs.filter("doc_id >= 600"), model).collect()
    n_errors = 0
    for row in scored:
        text, toxic_sentences = generate_labeled_text(row.doc_id)
        n_errors += [
            text[span.start : span.end] for span in row.offending
        ] != toxic_sentences
    assert len(scored) == 200 and n_errors <= 4
    assert toxicity.score_texts(["You utter Z0RBLAXER!"], model)[0][0] > 0.5


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_sentence_model", lambda *sample: sample)
    docs = documents(
        spark,
        [(seed, generate_labeled_text(seed)[0]) for seed in range(200)]
        + [(200, LONG_TEXT)],
    )
    labels_df = labels(spark, [(seed, int(seed % 4 == 0)) for seed in range(201)])
    texts, toxic, sample_weights, *_ = toxicity.train_toxicity_model(
        docs, labels_df, max_chars=20_000
    )
    assert 15_000 < sum(map(len, texts)) <= 20_000
    assert (sample_weights @ toxic, sample_weights.sum()) == pytest.approx((51, 201))
    assert (
        toxicity.train_toxicity_model(docs.repartition(7), labels_df, max_chars=20_000)[
            0
        ]
        == texts
    )
    assert len(toxicity.train_toxicity_model(docs, labels_df, max_texts=10)[0]) == 10


def test_query_predicts_held_out_labels(spark, medium):
    result = queries.toxicity_scores(spark, medium)
    assert "Exchange" not in physical_plan(result)
    rows = {row.doc_id: row for row in result.collect()}
    assert len(rows) == load(spark, medium, "documents").count()
    assert all(row.held_out == (crc32(b"%d" % i) % 5 == 0) for i, row in rows.items())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    labeled_rows = [
        (label["toxic"], rows[label["doc_id"]])
        for label in read_stored_rows(medium, "labels")
    ]
    y_true, y_score = np.array(
        [(toxic, row.score) for toxic, row in labeled_rows if row.held_out]
    ).T
    assert roc_auc(y_true, y_score) > 0.9
    assert (y_score[y_true == 1] >= 0.5).mean() > 0.8 and (
        y_score[y_true == 0] >= 0.5
    ).mean() < 0.02


def test_held_out_labels_and_extra_columns_do_not_affect_scores(spark, small, tmp_path):
    flipped = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    flipped_labels = load(spark, small, "labels").withColumn("toxic", flipped)
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    minimal_docs = load(spark, small, "documents").select("doc_id", "text")
    minimal_docs.write.parquet(str(tmp_path / "documents.parquet"))
    scores = (
        to_sorted_tuples(queries.toxicity_scores(spark, data_dir))
        for data_dir in (small, str(tmp_path))
    )
    assert next(scores) == next(scores)


def test_handles_edge_case_rows(spark):
    toxic_rows = [
        (7, f"{LONG_TEXT}\n日本 😀 zorblax! Bye."),
        (None, "Zorblax."),
        (None, "Zorblax."),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + toxic_rows))
    scores = toxicity.score_toxicity(docs, MODEL).selectExpr(
        "doc_id", "round(score, 2)"
    )
    expected = [(i, 0.1) for i, _ in EDGE_CASE_ROWS] + [
        (i, 0.96) for i, _ in toxic_rows
    ]
    assert to_sorted_tuples(scores) == sort_null_safe(expected)
    filtered = toxicity.drop_toxic(docs, MODEL)
    assert to_sorted_tuples(filtered.select("doc_id", "text")) == sort_null_safe(
        EDGE_CASE_ROWS
    )
    cleaned = toxicity.remove_offending_sentences(docs, MODEL)
    expected = [*EDGE_CASE_ROWS, (7, f"{LONG_TEXT}\nBye."), (None, ""), (None, "")]
    assert to_sorted_tuples(cleaned.select("doc_id", "text")) == sort_null_safe(
        expected
    )
    assert_clashing_columns_intact(filtered)
    assert_clashing_columns_intact(cleaned)

    edge_case_labels = [
        (1, 1),
        (2, 0),
        (3, None),
        (4, 0),
        (5, 0),
        (5, 1),
        (5, 1),
        (7, 1),
        (None, 1),
    ]
    model = toxicity.train_toxicity_model(
        docs, with_clashing_columns(labels(spark, edge_case_labels))
    )
    assert all(
        0 <= row.score <= 1 for row in toxicity.score_toxicity(docs, model).collect()
    )


@pytest.mark.parametrize(
    "known, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(2, 1), (3, 0)], 0.5)]
)
def test_degenerate_training_data_yields_constant_score(spark, known, score):
    docs = documents(spark, [(1, "Some words."), (2, None), (3, "?")])
    model = toxicity.train_toxicity_model(docs, labels(spark, known))
    assert {row.score for row in toxicity.score_toxicity(docs, model).collect()} == {
        score
    }


def test_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    model = toxicity.train_toxicity_model(empty_docs, labels(spark, [(1, 1)]))
    assert toxicity.score_toxicity(empty_docs, model).isEmpty()


@pytest.mark.parametrize(
    "model",
    [
        noisy_or.SentenceModel(MODEL.weights | {"<笨>": math.pi}, -math.e, 1 / 3),
        noisy_or.SentenceModel.constant(0.25),
    ],
)
def test_model_save_load_round_trip_preserves_scores(spark, tmp_path, model):
    texts = [
        "",
        "Mud duck. Fine.",
        "笨笨。",
        *(generate_labeled_text(seed)[0] for seed in range(8)),
    ]
    expected = toxicity.score_texts(texts, model)
    model.save(spark, str(tmp_path / "toxicity.json"))
    loaded = noisy_or.SentenceModel.load(spark, str(tmp_path / "toxicity.json"))
    assert loaded == model and toxicity.score_texts(texts, loaded) == expected
