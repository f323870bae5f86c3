"""Tests for model promotion and tuning, label proxy detection and description features."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest

from shelfspark import storage
from shelfspark.errors import InputError
from shelfspark.jobs import features, scoring, stores
from shelfspark.ml import promotion
from shelfspark.ml.learners import GRADIENT_BOOSTING, LOGISTIC
from shelfspark.ml.model import BookModel
from shelfspark.ml.proxies import detect_label_proxies
from shelfspark.ml.training import Experiment
from shelfspark.queries import modeling
from shelfspark.schemas import CATALOG_VOLUMES, LABELED_BOOKS
from shelfspark.sources.readers import load, table_path
from shelfspark.sources.versions import Store
from tests.support import make_df, save


@pytest.fixture(scope="module")
def experiment(spark, small):
    return Experiment.of(load(spark, small, LABELED_BOOKS))


@pytest.mark.parametrize(
    "new, wins",
    [
        ((0.6, 0.1, 0.1), True),
        ((0.4, 0.9, 0.9), False),
        ((0.5, 0.6, 0.1), True),
        ((0.5 - 1e-16, 0.5, 0.6), True),
        ((0.5, 0.5, 0.5), False),
        ((None, None, 1.0), False),
    ],
)
def test_is_better_compares_metrics_in_priority_order(new, wins):
    names = ("average_precision", "roc_auc", "f1")
    assert promotion.is_better(dict(zip(names, new)), dict.fromkeys(names, 0.5)) is wins


def test_serves_only_fully_written_better_models(
    spark, experiment, tiny, tmp_path, monkeypatch
):
    train_set = experiment.training_set()
    store = Store(spark, str(tmp_path / "store"))
    stump = replace(
        train_set.fit(GRADIENT_BOOSTING.tuned(maxIter=1, maxDepth=1)),
        leak_terms=["other"],
    )
    better = train_set.fit(LOGISTIC.tuned(maxIter=15))
    assert (
        promotion.evaluate_and_promote(store, stump, experiment)["served_version"] == 1
    )

    def fail_after_partial_write(spark, location, text, write=storage.write_text):
        write(spark, location, text[: len(text) // 2])
        raise OSError("the disk is full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_text", fail_after_partial_write)
        promotion.evaluate_and_promote(store, better, experiment)
    assert BookModel.load(spark, store.location).model_name == stump.model_name

    promoted, tied = (
        promotion.evaluate_and_promote(store, better, experiment) for _ in range(2)
    )
    assert (promoted["version"], promoted["rival_version"], promoted["promoted"]) == (
        3,
        1,
        True,
    )
    assert (tied["version"], tied["served_version"], tied["promoted"]) == (4, 3, False)
    assert json.loads((tmp_path / "store/version-4/decision.json").read_text()) == tied

    scoring.score_records(
        spark, table_path(tiny, LABELED_BOOKS), store.location, str(tmp_path)
    )
    assert (
        spark.read.parquet(str(tmp_path / "scored")).first().model_name
        == better.model_name
    )
    assert stores.restore_version(spark, store.location, 1) == {
        "current": 1,
        "history": [1, 3, 1],
    }
    with pytest.raises(InputError, match="never published"):
        stores.restore_version(spark, store.location, 2)
    with pytest.raises(InputError, match="only by promotion"):
        better.save(spark, store.location)


def test_serves_version_with_higher_test_average_precision(spark, small, few_trees):
    pdf = modeling.retrain_and_promote_model(spark, small).toPandas()
    test_pdf = pdf[pdf.split == "test"]

    def average_precision(score) -> float:
        return np.mean(
            [
                test_pdf.actual[score >= cutoff].mean()
                for cutoff in score[test_pdf.actual == 1]
            ]
        )

    old_ap, new_ap = map(
        average_precision, (test_pdf.old_probability, test_pdf.new_probability)
    )
    assert (
        pdf.row_id.is_unique and len(pdf) == load(spark, small, LABELED_BOOKS).count()
    )
    assert old_ap != new_ap and set(pdf.served_version) == {2 if new_ap > old_ap else 1}
    expected_probs = pdf.new_probability if new_ap > old_ap else pdf.old_probability
    assert pdf.served_probability.equals(expected_probs)


def test_detects_label_proxy_not_covered_by_leak_terms(spark):
    def make_book(index: int) -> dict:
        tags = ["Fiction", "Fiction", "list:x", "Chart topper"][: 4 if index < 3 else 2]
        return {
            "is_bestseller": int(index < 4),
            "ol_subjects": repr(tags),
            "publisher": " ",
        }

    books = make_df(spark, LABELED_BOOKS, map(make_book, range(10)))
    proxies = {
        (row.kind, row.value): row[2:] for row in detect_label_proxies(books).collect()
    }
    assert proxies.pop(("subject", "Chart topper")) == pytest.approx(
        (3, 0, 1, 91 / 3, 45 / 7)
    )
    assert set(proxies.values()) == {(4, 6, 0.4, 4.5 / 6.5, None)} and len(proxies) == 4
    assert detect_label_proxies(books.limit(0)).isEmpty()


def test_tfidf_encoding_uses_saved_vocabulary(spark, tmp_path):
    def save_catalog(name: str, *texts: str | None) -> str:
        infos = ({"description": text} for text in texts)
        rows = [
            {"volume_id": str(n), "volume_info": info} for n, info in enumerate(infos)
        ]
        return save(tmp_path / f"{name}.parquet", CATALOG_VOLUMES, rows * 2)

    train_path = save_catalog(
        "old", "Ha ha HA, café!", "ha ha", "cafe", "ha", " nan ", "?", None
    )
    features.fit_description_terms(spark, train_path, str(tmp_path))
    vocab_path = str(tmp_path / "vocabulary")
    encoded_path = str(tmp_path / "encoded")
    terms = sorted(spark.read.parquet(vocab_path).drop("idf").collect())
    assert terms == [("cafe", 0, 2), ("ha", 1, 3), ("ha ha", 2, 2)]

    features.encode_descriptions(
        spark, save_catalog("new", "ha ha ha new", "new"), vocab_path, encoded_path
    )
    tfidf = 3 * (1 + math.log(5 / 4)), 2 * (1 + math.log(5 / 3))
    weights = dict(spark.read.parquet(encoded_path).select("term", "weight").collect())
    l2_norm = math.hypot(*tfidf)
    assert weights == pytest.approx(
        {"ha": tfidf[0] / l2_norm, "ha ha": tfidf[1] / l2_norm}
    )
