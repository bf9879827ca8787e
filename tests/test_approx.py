import math

from payscope.plans import wages


def test_approx_key_count_within_bounds(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        tables = f"{data_root}/{folder}"
        exact = {(r["year"], r["key_type"]): r["keys"] for r in wages.key_count(spark, tables).collect()}
        approx = {(r["year"], r["key_type"]): r["keys"] for r in wages.approx_key_count(spark, tables).collect()}
        assert set(exact) == set(approx)
        for k, n in exact.items():
            if n < 100:
                assert approx[k] == n
            else:
                assert abs(approx[k] - n) <= 0.05 * n


def test_approx_midpoints_within_rank_band(spark, data_root):
    tables = f"{data_root}/sf0.01"
    ranked = wages.wage_rank_index(spark, tables).collect()
    by = {}
    for r in ranked:
        by.setdefault((r["year"], r["key_type"], r["measure"]), []).append(r)
    for r in wages.approx_quartile_midpoints(spark, tables).collect():
        group = sorted(by[(r["year"], r["key_type"], r["measure"])], key=lambda x: x["idx"])
        n = len(group)
        target = (n * (2 * r["cluster"] + 1)) // 8
        band = math.ceil(0.01 * n)
        allowed = {g["wage"] for g in group if abs(g["idx"] - target) <= band}
        assert r["wage"] in allowed


def test_approx_bands_agree_with_exact_bands(spark, data_root):
    from payscope.plans import bands

    tables = f"{data_root}/sf0.01"
    exact = {(r["year"], r["key_type"], r["key"]): r["cluster"] for r in bands.salary_bands_any_k(spark, tables).collect()}
    approx = {(r["year"], r["key_type"], r["key"]): r["cluster"] for r in bands.approx_salary_bands(spark, tables).collect()}
    assert set(exact) == set(approx)
    same = sum(exact[k] == approx[k] for k in exact)
    assert same / len(exact) >= 0.95
