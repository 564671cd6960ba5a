"""Sizing for the frequent-items sketch used by Spark's ``approx_top_k``."""

import math

# With m slots, the maximum error is 3.5 / m of the total item count; the load factor is 3/4.
_ERROR_PER_SLOT = 3.5
_LOAD_FACTOR = 0.75


def get_max_items_tracked(error_share: float) -> int:
    """Return the ``maxItemsTracked`` that bounds count error to ``error_share`` of all items."""
    return math.ceil(_LOAD_FACTOR * _ERROR_PER_SLOT / error_share)
