"""Exact binomial probabilities and confidence bounds for a failure rate."""

from math import exp, lgamma, log, log1p


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the probability of at most ``failures`` in ``trials`` independent trials with failure ``rate``."""
    if failures >= trials or rate <= 0:
        return 1.0
    if rate >= 1:
        return 0.0
    if failures > trials * rate:
        return 1 - binomial_cdf(trials - failures - 1, trials, 1 - rate)
    log_coefficient = (
        lgamma(trials + 1) - lgamma(failures + 1) - lgamma(trials - failures + 1)
    )
    total = term = exp(
        log_coefficient + failures * log(rate) + (trials - failures) * log1p(-rate)
    )
    # Terms decrease monotonically below the mean, so stop as soon as one no longer changes the sum.
    for count in range(failures, 0, -1):
        term *= count * (1 - rate) / ((trials - count + 1) * rate)
        if total + term == total:
            break
        total += term
    return total


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the failure rate at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(failures, trials, mid) > alpha else (low, mid)
        )
    return high
