import math

import pytest

from eventlens.functions import distributions as dist


@pytest.mark.parametrize("a,b,x", [(2.0, 3.0, 0.5), (0.5, 4.0, 0.1), (10.0, 0.5, 0.9), (30.0, 30.0, 0.45),
                                   (4.0, 0.5, 0.999), (0.5, 0.5, 0.001)])
def test_betainc_matches_commons_math(spark, a, b, x):
    expected = float(spark.sql(
        f"SELECT reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        f"{x}D, {a}D, {b}D) AS v").first()["v"])
    assert dist.betainc(a, b, x) == pytest.approx(expected, rel=1e-10, abs=1e-14)


def test_normal_tail_matches_erfc(spark):
    expected = float(spark.sql(
        "SELECT reflect('org.apache.commons.math3.special.Erf', 'erfc', 1.3D) AS v").first()["v"])
    assert dist.normal_two_sided(1.3 * math.sqrt(2.0)) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("df,q", [(1, 12.706204736), (8, 2.306004135), (30, 2.042272456), (1000, 1.962339081)])
def test_t_quantile_table(df, q):
    assert dist.t_quantile_975(df) == pytest.approx(q, rel=1e-8)
    assert dist.t_two_sided(q, df) == pytest.approx(0.05, rel=1e-8)


def test_f_tail_reduces_to_t():
    # F(1, d) upper tail equals the two-sided t tail of sqrt(F)
    assert dist.f_upper(4.0, 1, 12) == pytest.approx(dist.t_two_sided(2.0, 12), rel=1e-12)
