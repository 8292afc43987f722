"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979)."""

from typing import NamedTuple

import numpy as np

# Keys are non-negative longs.
KEY_BITS = 63


class Bucket(NamedTuple):
    """A bucket for keys whose leading ``depth`` bits equal ``prefix``. ``page`` names its data file, if any."""

    prefix: int = 0
    depth: int = 0
    page: str | None = None

    def span(self, prefix_bits: int = KEY_BITS) -> slice:
        """Return the range of key prefixes of length ``prefix_bits`` that this bucket covers."""
        return slice(
            self.prefix << prefix_bits - self.depth,
            self.prefix + 1 << prefix_bits - self.depth,
        )


class HashDirectory:
    """A directory whose ``slots`` map each key prefix of length ``depth`` (the global depth) to a bucket id."""

    def __init__(self, buckets: list[Bucket]):
        self.buckets = list(buckets)
        self.depth = max(bucket.depth for bucket in buckets)
        self.slots = np.empty(1 << self.depth, np.int32)
        for bucket_id, bucket in enumerate(buckets):
            self.slots[bucket.span(self.depth)] = bucket_id

    def split_overfull(self, prefix_loads: np.ndarray, capacity: float) -> None:
        """Split buckets until each fits within ``capacity`` or reaches the prefix length of ``prefix_loads``.

        ``prefix_loads`` holds the load per key prefix. Its prefixes must be at least ``depth`` bits long.
        """
        prefix_bits = len(prefix_loads).bit_length() - 1
        bucket_id = 0
        while bucket_id < len(self.buckets):
            bucket = self.buckets[bucket_id]
            if (
                bucket.depth < prefix_bits
                and prefix_loads[bucket.span(prefix_bits)].sum() > capacity
            ):
                self._split(bucket_id)
            else:
                bucket_id += 1

    def _split(self, bucket_id: int) -> None:
        prefix, local_depth, page = self.buckets[bucket_id]
        if local_depth == self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), local_depth + 1
        # Both new buckets share the old page, each reading its own key range, until they are next written.
        lower = Bucket(2 * prefix, local_depth + 1, page)
        upper = Bucket(2 * prefix + 1, local_depth + 1, page)
        self.slots[upper.span(self.depth)] = len(self.buckets)
        self.buckets[bucket_id] = lower
        self.buckets.append(upper)
