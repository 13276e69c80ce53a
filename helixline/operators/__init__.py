"""DataFrame-to-DataFrame steps over reports, cells, logs and keyed tables."""
