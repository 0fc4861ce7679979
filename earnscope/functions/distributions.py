"""Tail probabilities for significance tests."""

import math

# Smaller p-values are below the precision of the test statistics and are reported as 0.
MIN_P_VALUE = 2e-16
# Beyond this cap the tail probability no longer changes, but lgamma loses precision.
_MAX_DEGREES_OF_FREEDOM = 1e8


def f_test_p_value(f_value: float, df: float, residual_df: float) -> float:
    """Return the probability that an F-distributed variable exceeds ``f_value``."""
    if f_value <= 0:
        return 1.0
    residual_df = min(residual_df, _MAX_DEGREES_OF_FREEDOM)
    odds = df * f_value / residual_df
    p_value = _incomplete_beta(
        residual_df / 2, df / 2, 1 / (1 + odds), odds / (1 + odds)
    )
    return p_value if p_value >= MIN_P_VALUE else 0.0


def t_test_p_value(t_value: float, df: float) -> float:
    """Return the two-sided p-value of ``t_value`` under Student's t-distribution."""
    return f_test_p_value(t_value**2, 1, df)


def _incomplete_beta(a: float, b: float, x: float, complement: float) -> float:
    """Evaluate the regularised incomplete beta function by continued fraction (DLMF 8.17.22)."""
    if x <= 0:
        return 0.0
    if x * (b + 1) > complement * (a + 1):
        return 1 - _incomplete_beta(b, a, complement, x)
    fraction = 1.0
    for m in range(200 + int(4 * math.sqrt(min(a, b))), 0, -1):
        fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
        fraction = 1 - (a + m - 1) * (a + b + m - 1) * x / (
            (a + 2 * m - 2) * (a + 2 * m - 1) * fraction
        )
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(complement) - log_beta) / (
        a * fraction
    )
