"""Reports on a table of kept records equal those on the extract."""

import io
from contextlib import redirect_stdout

from payscope.plans import bands, jobs, trends, wages
from payscope.session import work_dir
from tests.conftest import rows_of


def _plan(df):
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_reports_read_the_kept_records(spark, data_root):
    tables, settled = f"{data_root}/odd", work_dir(spark, "settled")
    jobs.settle_records(spark, tables, settled)
    for report in (wages.wage_ranking, wages.canonical_occupation_ranking, wages.pairwise_average, bands.occupation_clusters, trends.occupation_trend):
        if report is wages.canonical_occupation_ranking:
            spark.read.parquet(f"{tables}/occupation_codes.parquet").write.parquet(f"{settled}/occupation_codes.parquet")
        assert rows_of(report(spark, settled)) == rows_of(report(spark, tables)), report.__name__
    assert "line_no" in _plan(wages.occupation_mean_wage(spark, tables))
    assert "line_no" not in _plan(wages.occupation_mean_wage(spark, settled))
