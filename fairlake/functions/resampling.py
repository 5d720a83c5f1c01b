"""Bootstrap confidence intervals computed from aggregated counts."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, struct


def bootstrap_rate_difference_interval(
    rate_a_cols: tuple[str, str],
    rate_b_cols: tuple[str, str],
    seed: int,
    num_resamples: int = 1000,
    confidence: float = 0.95,
) -> Column:
    """Return the ``low`` and ``high`` percentile bootstrap bounds for rate A minus rate B.

    Each rate is a pair of columns: success count and total count. Sampling n rows with replacement
    from n rows with k successes gives a Binomial(n, k/n) success count, so resamples are drawn
    directly from the counts. This is equivalent to resampling rows, at a cost independent of n.
    """
    tail_probability = (1 - confidence) / 2

    def compute_bounds(
        successes_a: int, total_a: int, successes_b: int, total_b: int
    ) -> np.ndarray:
        rng = np.random.default_rng(seed)
        rates_a = rng.binomial(total_a, successes_a / total_a, num_resamples) / total_a
        rates_b = rng.binomial(total_b, successes_b / total_b, num_resamples) / total_b
        return np.quantile(rates_a - rates_b, [tail_probability, 1 - tail_probability])

    @pandas_udf("low double, high double")
    def interval_udf(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [compute_bounds(*row) for row in counts_pdf.to_numpy()],
            columns=["low", "high"],
        )

    return interval_udf(struct(*rate_a_cols, *rate_b_cols))
