"""Small wage_extract tables built by the tests; every row here is made up for the tests."""

from datetime import datetime

from payscope.sources.extract import EXTRACT_FIELDS, EXTRACT_SCHEMA

T0 = datetime(2012, 5, 1, 8, 0, 0)
T1 = datetime(2013, 1, 2, 9, 30, 0)


def extract_row(
    source_file: str,
    line_no: int,
    industry: str | None,
    occupation: str | None,
    mean: str | None,
    median: str | None,
    landed_at: datetime = T0,
    occ_code: str | None = "11-1011",
    naics: str | None = "111000",
    short: bool = False,
) -> tuple:
    fields = {name: None for name in EXTRACT_FIELDS}
    fields.update(
        naics=naics, naics_title=industry, occ_code=occ_code, occ_title=occupation,
        a_mean=mean, a_median=median,
    )
    if not short:
        fields.update(a_pct75="1", a_pct90="2")
    values = [fields[n] for n in EXTRACT_FIELDS]
    return (*values, "0000000", "U.S.", source_file, line_no, landed_at)


def extract_frame(spark, rows):
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


FILE_2012 = "/landing/2012/x/nat4d_M2012_dl_1.xls.csv"
FILE_2013 = "/landing/nat4d_M2013_dl_2.xlsx.csv"


def wage_rows() -> list[tuple]:
    """The wage rows of the cleaning fixture, plus header, short, repeated and re-landed lines."""
    f = FILE_2012
    return [
        extract_row(f, 1, "NAICS_TITLE", "OCC_TITLE", "A_MEAN", "A_MEDIAN", naics="NAICS"),
        extract_row(f, 2, "Logging", "Cooks", "10000", "9000"),
        extract_row(f, 3, "Mining", "Cooks", "20000", "18000"),
        extract_row(f, 4, "Retail", "Cooks", "60000", "54000"),
        extract_row(f, 5, "Logging", "Managers, All Other", "80000", "70000"),
        extract_row(f, 6, "Mining", "Managers, All Other", "100000", "90000"),
        extract_row(f, 7, "Retail", "Surgeons", "200000", "#"),
        extract_row(f, 8, "Retail", "Actors", "*", "40000"),
        extract_row(f, 9, "Mining", "Clerks", "31,000", "30000"),
        extract_row(f, 10, "Retail", "Clerks", "35000", "33000"),
        extract_row(f, 11, "Retail", "Truncated", None, None, short=True),
        # Line 3 repeated in the same landing, and the file landing again later:
        # the later landing carries a different wage, which must not count.
        extract_row(f, 3, "Mining", "Cooks", "20000", "18000"),
        extract_row(f, 3, "Mining", "Cooks", "99999", "99999", landed_at=T1),
        extract_row(f, 12, None, None, " 1e3 ", "+5"),
        extract_row(f, 13, "Retail", "Clerks", "NaN", "33000"),
    ]
