import pytest
from pyspark.sql import functions as F

from payscope.operators import trends
from payscope.operators.models import TrendLineModel, spark_elastic_net

YEARS = list(range(2007, 2016))
# Made-up yearly wage series of the trend fixture.
SERIES = {
    "linear": [40000 + 1000 * i for i in range(9)],
    "noisy": [50000, 51500, 51000, 53000, 54500, 54000, 56500, 57000, 59000],
    "flat": [30000] * 9,
    "tiny": [10 + 0.05 * i for i in range(9)],
}


def _points(spark, series=SERIES):
    rows = [(k, y, float(w), float(y)) for k, ws in series.items() for y, w in zip(YEARS, ws)]
    return spark.createDataFrame(rows, "occupation string, year int, label double, feature double")


def test_closed_form_slopes(spark):
    lines = {r["occupation"]: r for r in trends.training_metrics(trends.fit_lines(_points(spark), ["occupation"])).collect()}
    assert lines["linear"]["slope"] == pytest.approx(999.8768, abs=1e-3)
    assert lines["noisy"]["slope"] == pytest.approx(1074.8773, abs=1e-3)
    assert lines["flat"]["slope"] == 0.0
    assert lines["tiny"]["slope"] == 0.0
    assert lines["linear"]["rmse"] == pytest.approx(0.3182, abs=1e-3)
    assert lines["noisy"]["rmse"] == pytest.approx(613.2539, abs=1e-3)
    assert lines["noisy"]["r2"] == pytest.approx(0.9535, abs=1e-4)
    assert lines["flat"]["r2"] is None
    assert lines["tiny"]["rmse"] == pytest.approx(0.1291, abs=1e-3)


def test_forecast_and_short_series(spark):
    pts = _points(spark).unionByName(
        _points(spark, {"single": [12345]}).where(F.col("year") == 2007)
    )
    lines = trends.fit_lines(pts, ["occupation"])
    single = lines.where(F.col("occupation") == "single").first()
    assert single["slope"] is None and single["intercept"] is None
    f = {r["occupation"]: r["wage"] for r in trends.forecast_years(lines, ["occupation"], 2016, 2016).collect()}
    assert "single" not in f
    assert f["linear"] == pytest.approx(48999.3838, abs=1e-3)
    assert f["noisy"] == pytest.approx(59429.9423, abs=1e-3)
    assert f["flat"] == pytest.approx(30000.0)
    assert f["tiny"] == pytest.approx(10.2, abs=1e-9)


def test_unpenalised_backtest(spark):
    pts = _points(spark, {"noisy": SERIES["noisy"]}).where(F.col("year") < 2015)
    lines = trends.fit_lines(pts, ["occupation"], reg_param=0.0)
    row = lines.withColumn("f", trends.line_value(F.lit(2015.0))).first()
    assert row["f"] == pytest.approx(57964.2857, abs=1e-3)
    assert 59000 - row["f"] == pytest.approx(1035.7143, abs=1e-3)


def test_closed_form_agrees_with_spark_ml(spark):
    pts = _points(spark, {"noisy": SERIES["noisy"]})
    closed = trends.fit_lines(pts, []).first()
    model = spark_elastic_net(pts, 100, trends.REG_PARAM, trends.ELASTIC_NET_PARAM)
    assert model.coefficients[0] == pytest.approx(closed["slope"], rel=1e-4)
    assert model.intercept == pytest.approx(closed["intercept"], rel=1e-6)


def test_model_save_load_roundtrip(spark, tmp_path):
    pts = _points(spark)
    model = TrendLineModel(trends.fit_lines(pts, []))
    before = {(r["occupation"], r["year"]): r["prediction"] for r in model.transform(pts).collect()}
    model.save(str(tmp_path / "m"))
    loaded = TrendLineModel.load(spark, str(tmp_path / "m"))
    after = {(r["occupation"], r["year"]): r["prediction"] for r in loaded.transform(pts).collect()}
    assert after == before
    with pytest.raises(Exception):
        model.save(str(tmp_path / "m"))


def test_training_history_and_report(spark, data_root, tmp_path):
    from payscope.plans import trends as plans

    tables = f"{data_root}/sf0.01"
    hist = plans.training_history(spark, tables).orderBy("iteration").collect()
    assert len(hist) >= 2 and hist[0]["iteration"] == 0
    assert all(r["total_iterations"] == len(hist) - 1 for r in hist)
    objectives = [r["objective"] for r in hist]
    assert objectives[-1] <= objectives[0]
    target = str(tmp_path / "report")
    written = plans.regression_report_sink(spark, tables, target).collect()
    direct = plans.regression_report(spark, tables).collect()
    assert len(written) == 1
    assert written[0]["num_iterations"] == direct[0]["num_iterations"] == len(hist) - 1
    assert written[0]["objective_history"] == pytest.approx(objectives)
    metrics = plans.regression_metrics(spark, tables).first()
    assert written[0]["rmse"] == pytest.approx(metrics["rmse"])
    assert written[0]["r2"] == pytest.approx(metrics["r2"])
