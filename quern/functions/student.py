"""Student's t distribution, for the few test statistics that a fitted model reports."""

from __future__ import annotations

import math

# Tail probabilities below this are reported as 0.
MIN_P_VALUE = 1e-12
# Above this, the normal approximation is accurate to about seven digits and the beta function starts losing precision.
_NORMAL_APPROX_DOF = 1e8


def two_sided_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value of ``t`` with ``dof`` degrees of freedom."""
    if t == 0:
        return 1.0
    if dof > _NORMAL_APPROX_DOF or math.isinf(t):
        p_value = math.erfc(abs(t) / math.sqrt(2))
    else:
        denominator = dof + t * t
        p_value = _incomplete_beta(dof / 2, 0.5, dof / denominator, t * t / denominator)
    return 0.0 if p_value < MIN_P_VALUE else p_value


def critical_value(confidence: float, dof: float) -> float:
    """Find the two-sided critical t value for the given confidence level by bisection."""
    low, high = 0.0, 1.0
    while two_sided_p_value(high, dof) > 1 - confidence:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if two_sided_p_value(middle, dof) > 1 - confidence
            else (low, middle)
        )
    return high


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Compute the regularized incomplete beta function. ``one_minus_x`` is passed separately to preserve precision."""
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_continued_fraction(b, a, one_minus_x, x)
    return _beta_continued_fraction(a, b, x, one_minus_x)


def _beta_continued_fraction(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the continued fraction of Abramowitz and Stegun 26.5.8 by backward recurrence."""
    fraction = 1.0
    for m in range(400, -1, -1):
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd / (1 + even / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )
