"""Key-seeded random sampling that is deterministic across passes, task retries and partitionings."""

import math

import numpy as np

from hashmark.session import register_module_by_value

register_module_by_value(__name__)


def splitmix64(keys: np.ndarray, stream_ids: np.ndarray | int) -> np.ndarray:
    """Generate 64 random bits per key and stream ID using SplitMix64. The inputs follow NumPy broadcasting rules."""
    steps = np.atleast_1d(stream_ids).astype(np.uint64) + np.uint64(1)
    bits = keys.view(np.uint64) + steps * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def sample_poisson(bits: np.ndarray, mean: int) -> np.ndarray:
    """Convert random bits to Poisson counts by inverse transform sampling, with the CDF tabulated around the mean."""
    half_width = 20 + 10 * math.isqrt(mean)
    counts = np.arange(max(0, mean - half_width), mean + half_width)
    log_weights = np.cumsum(np.log(mean / np.maximum(counts, 1)))
    unnormalised_cdf = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[
        np.searchsorted(
            unnormalised_cdf[:-1] / unnormalised_cdf[-1],
            (bits >> np.uint64(11)) * 2.0**-53,
        )
    ]
