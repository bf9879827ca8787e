import csv

import duckdb

from payscope.sources.lines import parse_extract_lines

LINES = "source_file string, line_no long, line string, landed_at timestamp_ntz"


def _python_parse(line):
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None
    fields = (next(csv.reader([line])) + [None] * 24)[:24]
    return tuple(None if v in ("", None) else v for v in fields)


def test_quoting_padding_and_extra_fields(spark):
    from datetime import datetime

    # Made-up lines, deliberately malformed (byte-order mark, quotes, padding, extra fields).

    t = datetime(2012, 1, 1)
    lines = spark.createDataFrame(
        [("f", 1, "﻿NAICS,NAICS_TITLE", t), ("f", 2, '1,"Mining, Quarrying",x,"Say ""hi""",  sp  ,"",e\r', t),
         ("f", 3, ",".join(str(i) for i in range(30)), t), ("f", 4, "", t), ("f", 2, "changed later", datetime(2013, 1, 1))],
        LINES,
    )
    got = {r["line_no"]: tuple(r)[2:] for r in parse_extract_lines(lines).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1][:3] == ("NAICS", "NAICS_TITLE", None)
    assert got[2][:7] == ("1", "Mining, Quarrying", "x", 'Say "hi"', "  sp  ", None, "e")
    assert got[3] == tuple(str(i) for i in range(24))


def test_matches_python_csv_on_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}/extract_lines.parquet"
        got = {(r[0], r[1]): tuple(r)[2:] for r in parse_extract_lines(spark.read.parquet(path)).collect()}
        firsts = duckdb.sql(
            f"SELECT source_file, line_no, line FROM '{path}' "
            "QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) = 1"
        ).fetchall()
        expected = {(f, n): _python_parse(line) for f, n, line in firsts}
        expected = {k: v for k, v in expected.items() if v is not None}
        assert got == expected


def test_csv_ranking_job_matches_plain_python(spark, data_root):
    import re

    from payscope.plans.jobs import csv_wage_ranking_job

    folder = f"{data_root}/odd"
    got = {
        (r["year"], r["occupation"]): (round(r["mean_wage"], 6), r["position"], r["line"].split("\t")[0])
        for r in csv_wage_ranking_job(spark, folder).collect()
    }
    path = f"{folder}/extract_lines.parquet"
    firsts = duckdb.sql(
        f"SELECT source_file, line_no, line FROM '{path}' "
        "QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at) = 1"
    ).fetchall()
    number = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    sums: dict = {}
    for f, _, line in firsts:
        fields = _python_parse(line)
        if fields is None:
            continue
        mean, median = (fields[10] or "").strip(" "), (fields[19] or "").strip(" ")
        if not (number.match(mean) and number.match(median)):
            continue
        name = f.rsplit("/", 1)[-1]
        m = re.search(r"_M(?:ay)?([0-9]{4})_dl", name) or re.search(r"^(?:.*/)?([0-9]{4})/", f)
        key = (int(m.group(1)), fields[3] or "")
        s, n = sums.get(key, (0.0, 0))
        sums[key] = (s + float(mean), n + 1)
    avg = {k: s / n for k, (s, n) in sums.items()}
    want = {}
    for year in {y for y, _ in avg}:
        ranked = sorted(((w, o) for (y, o), w in avg.items() if y == year), key=lambda t: (t[0], t[1].encode()))
        for pos, (w, o) in enumerate(ranked, 1):
            want[(year, o)] = (round(w, 6), pos, o)
    assert got == want
