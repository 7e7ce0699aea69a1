"""DataFrame -> DataFrame operators; none collects, caches or sorts unless sorting is its output."""
