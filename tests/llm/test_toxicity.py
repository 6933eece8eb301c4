from __future__ import annotations

from recordflow.llm.toxicity import SeverityModel, fit_severity, grade, score_severity


def test_thresholds_are_ordered_and_severity_rises():
    rows = [(0, ["calm"]), (1, ["calm", "rude"]), (2, ["rude", "vile"])] * 30  # made-up terms
    model = SeverityModel(rows)
    assert (model.cuts[1:] > model.cuts[:-1]).all()
    severity = [model.above(t).sum() for t in ("calm", "calm rude", "rude vile")]
    assert severity == sorted(severity) and severity[0] < 0.3 < 1.5 < severity[2]


def test_the_balance_of_the_classes_does_not_move_the_model(spark):
    clean, toxic = [(0, ["calm"]), (0, ["calm", "rude"])], [(1, ["rude"]), (2, ["rude", "vile"])]  # made-up terms
    few, many = SeverityModel(clean * 10 + toxic * 10), SeverityModel(clean * 90 + toxic * 10)
    assert abs(few.cuts - many.cuts).max() < 1e-6 and abs(few.above("rude") - many.above("rude")).max() < 1e-6

    def grades(copies):
        rows = [(i, 0, t) for i in range(10 * copies) for t in (["calm", "odd"] if i < copies else ["calm"])]
        rows += [(1000 + i, 1, t) for i in range(10) for t in (["odd", "calm"] if i < 5 else ["calm"])]
        found = grade(spark.createDataFrame(rows, "doc_id long, toxic long, term string")).filter("doc_id >= 1000")
        return sorted((r.doc_id, r.grade) for r in found.collect())

    assert grades(1) == grades(9)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, toxic int")
    model = fit_severity(docs, labels.limit(0))
    assert score_severity(docs, model).count() == 3 and score_severity(docs.limit(0), model).count() == 0
    assert fit_severity(docs, labels) is not None
