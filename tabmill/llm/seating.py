"""Executor-side Gibbs sampling for the Chinese restaurant process.

Prediction needs only the table count of each dish, not the full seating arrangement. Conditioned on
the other restaurants, the ``c`` customers of a dish occupy ``t`` tables with probability
proportional to ``rate**t * S(c, t)``, where S is the generalised Stirling number that sums over all
such arrangements (Teh, 2006). Random numbers are derived by hashing a key and a *stream* (a sequence
of seed integers), so samples for a given word are deterministic across tasks and retries.
"""

from collections.abc import Sequence

import numpy as np

from tabmill.llm.words import mix64

RandomStream = Sequence[int]

# Sample exactly up to this many customers, and use a normal approximation above it.
MAX_EXACT_CUSTOMERS = 512

VALUES_PER_STEP = 2**17


def draw_uniforms(keys: np.ndarray, stream: RandomStream) -> np.ndarray:
    salt = np.uint64(np.random.PCG64([len(stream), *stream]).random_raw())
    return ((mix64(keys ^ salt) >> 12) + 0.5) * 2.0**-52


def _draw_normals(keys: np.ndarray, stream: RandomStream) -> np.ndarray:
    radii = np.sqrt(-2 * np.log(draw_uniforms(keys, [*stream, 0])))
    return radii * np.cos(2 * np.pi * draw_uniforms(keys, [*stream, 1]))


def draw_log_gammas(
    shapes: np.ndarray, keys: np.ndarray, stream: RandomStream
) -> np.ndarray:
    """Return logs of gamma samples, using the rejection method of Marsaglia and Tsang (2000)."""
    log_samples = np.log(draw_uniforms(keys, stream)) / shapes
    pending, attempt = np.arange(len(keys)), 0
    while len(pending):
        scale = shapes[pending] + 2 / 3
        normal = _draw_normals(keys[pending], [*stream, attempt])
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100) ** 3
        threshold = normal**2 / 2 + scale * (1 - cube + np.log(cube))
        is_accepted = (
            np.log(draw_uniforms(keys[pending], [*stream, attempt])) < threshold
        )
        log_samples[pending[is_accepted]] += np.log(scale * cube)[is_accepted]
        pending = pending[~is_accepted]
        attempt = attempt + 1
    return log_samples


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Return a matrix of log generalised Stirling numbers, indexed by ``[customers, tables]``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for n in range(max_customers):
        row = log_stirling[n]
        next_row = log_stirling[n + 1]
        next_row[1 : n + 1] = row[1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        next_row[1 : n + 2] = np.logaddexp(next_row[1 : n + 2], row[: n + 1])
    return log_stirling


def _draw_tables_exact(
    customers: np.ndarray, log_rates: np.ndarray, discount: float, uniforms: np.ndarray
) -> np.ndarray:
    log_stirling = log_stirling_numbers(customers.max(initial=1), discount)[:, 1:]
    tables = np.ones_like(customers)
    magnitudes = np.ceil(np.log2(customers)).astype(int)
    for magnitude in np.unique(magnitudes):
        indices = np.flatnonzero(magnitudes == magnitude)
        truncated = log_stirling[:, : 2**magnitude]
        for chunk in np.array_split(
            indices, len(indices) * 2**magnitude // VALUES_PER_STEP + 1
        ):
            log_weights = truncated[customers[chunk]] + log_rates[
                chunk, None
            ] * np.arange(truncated.shape[1])
            cum_weights = np.exp(
                log_weights - log_weights.max(axis=1, keepdims=True)
            ).cumsum(axis=1)
            tables[chunk] += (
                cum_weights < uniforms[chunk, None] * cum_weights[:, -1:]
            ).sum(axis=1)
    return tables


def table_moments(
    customers: np.ndarray, log_rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count for large customer counts.

    Uses a saddle-point approximation of the generating function ``exp(rate / d * (1 - (1 - z)**d))``.
    The saddle point is found by bisection on the log of the odds ``z / (1 - z)``.
    """
    rates = np.exp(log_rates)
    one_minus_d = 1 - discount
    log_odds = np.zeros(len(customers))
    for step in 32 * 0.5 ** np.arange(50):
        odds = np.exp(log_odds)
        new_table_customers = rates * odds / (1 + odds) ** discount
        log_odds += np.where(
            one_minus_d * odds + new_table_customers < customers - 1, step, -step
        )
    n_new_tables = -rates / discount * np.expm1(-discount * np.log1p(odds))
    customer_variance = one_minus_d * odds * (1 + odds) + new_table_customers * (
        1 + one_minus_d * odds
    )
    return 1 + n_new_tables, np.maximum(
        n_new_tables - new_table_customers**2 / customer_variance, 0
    )


def draw_tables(
    customers: np.ndarray,
    log_rates: np.ndarray,
    discount: float,
    keys: np.ndarray,
    stream: RandomStream,
) -> np.ndarray:
    """Sample the table count of each dish, given its customer count."""
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    uniforms = draw_uniforms(keys[exact_idx], stream)
    tables[exact_idx] = _draw_tables_exact(
        customers[exact_idx], log_rates[exact_idx], discount, uniforms
    )
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    mean, variance = table_moments(
        customers[approx_idx], log_rates[approx_idx], discount
    )
    samples = np.rint(
        mean + np.sqrt(variance) * _draw_normals(keys[approx_idx], stream)
    )
    tables[approx_idx] = samples.clip(1, customers[approx_idx])
    return tables
