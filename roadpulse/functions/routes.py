"""Route-distance formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed link length the link-count route formula assumes, in metres.
DEFAULT_LINK_LENGTH = 500.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_distance(links, observations, first, last, link_length: float = DEFAULT_LINK_LENGTH) -> Column:
    """Distance travelled from the number of distinct links ``k``, the number of
    observations ``n`` and the first and last positions.

    * k = 1, n = 1: 0
    * k = 1, n > 1: last - first (negative when the vehicle was seen moving back)
    * k > 1: (L - first) + (k - 2) * L + last

    Null when a position the case needs is null.
    """
    k, n = _col(links), _col(observations)
    f, l = _col(first).cast("double"), _col(last).cast("double")
    length = F.lit(float(link_length))
    return (
        F.when((k == 1) & (n == 1), F.lit(0.0))
        .when(k == 1, l - f)
        .when(k > 1, (length - f) + (k - 2).cast("double") * length + l)
    )
