"""Tests for the ordinal regression toxicity model on held-out data. The insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from playstar.llm import ordinal, queries, tables, toxicity
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import made_up
from tests.llm.made_up import documents, random_text
from tests.made_up import frame

INSULTS = {0: [], 1: ["grumpix", "snarfle"], 2: ["vilethorn", "Rotmaw!"]}


def toxicity_rows(doc_ids: range) -> list[tuple]:
    def make_text(doc_id: int) -> str:
        insults = random.Random(doc_id).choices(INSULTS[doc_id % 3] or [""], k=2)
        return " ".join([random_text(doc_id, 40), *insults])

    return [(doc_id, make_text(doc_id)) for doc_id in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    grades = [(doc_id, doc_id % 3) for doc_id in range(300)] + [
        (0, None),
        (None, 2),
        (1, 0),
        (-5, 0),
    ]
    docs = documents(spark, toxicity_rows(range(300)) * 2 + made_up.edge_case_rows())
    return toxicity.train(docs, frame(spark, "doc_id bigint, grade int", grades))


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((6000, 3)) * 2
    weights = [2.0, 0.0, 0.7]
    thresholds = [1.0, 2.5, 4.5]
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    fitted = ordinal.fit(
        ordinal.CooMatrix(*dense.nonzero(), dense.ravel(), dense.shape), grades
    )
    assert fitted.weights == pytest.approx(weights, abs=0.15)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.25)


def test_predicts_grades_for_held_out_documents(spark, model):
    scored = toxicity.score(documents(spark, toxicity_rows(range(300, 450))), model)
    for doc_id, severity, grade, p_toxic, toxic in collect_rows(scored.drop("text")):
        assert grade == doc_id % 3 and severity == pytest.approx(grade, abs=0.3)
        assert toxic == (grade > 0) and p_toxic <= severity


def test_edge_case_rows_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    rows = [
        *made_up.edge_case_rows(),
        (1, random_text("long", 30_000) + " rotmaw" * 1_500),
    ]
    docs, extra_columns = made_up.with_clashing_columns(
        documents(spark, rows), "toxic", "GRADE"
    )
    result = toxicity.score(docs, model).toArrow()
    assert_rows_equal(
        result.select(["doc_id", "toxic"]),
        [(doc_id, doc_id == 1) for doc_id, _ in rows],
    )
    assert (-5, 0.0) in collect_rows(result.select(["doc_id", "severity"]))
    made_up.assert_columns_unchanged(result, extra_columns)


@pytest.mark.parametrize(
    "flags", [[], [(1, 0), (2, 0)]], ids=["no labels", "no toxic label"]
)
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, flags):
    docs = documents(spark, toxicity_rows(range(6)))
    model = toxicity.train_on_flags(
        docs, frame(spark, "doc_id bigint, toxic int", flags)
    )
    assert_rows_equal(
        toxicity.score(docs, model).select("severity", "toxic"), [(0.0, False)] * 6
    )
    assert toxicity.score(documents(spark, []), model).collect() == []


def test_predicts_flags_for_held_out_documents(spark, data_dirs):
    docs, labels = (
        tables.read(spark, data_dirs["sf0.1"], name) for name in ("documents", "labels")
    )
    model = toxicity.train_on_flags(docs, labels.filter("doc_id % 4 != 0"))
    held_out = docs.join(
        labels.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "flag"), "doc_id"
    )
    y_true, y_pred = np.array(
        collect_rows(toxicity.score(held_out, model).select("flag", "toxic"))
    ).T
    assert y_pred[y_true == 1].mean() > 0.93 and y_pred[y_true == 0].mean() < 0.01
    assert len(model.regression.thresholds) == 2


def test_query_grades_every_document(spark, data_dirs):
    result = queries.toxicity_grades(spark, data_dirs["sf0.01"]).toArrow()
    assert result.num_rows == 1000 and set(result["grade"].to_pylist()) == {0, 1, 2}
