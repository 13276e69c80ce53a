"""helixline: Spark jobs for genetic-test reports and the logs written while producing them.

The library flattens nested report documents into item tables, computes per-item result
distributions, loads and exports a wide-column result table kept cell by cell, classifies
and deduplicates report-log lines in batches or streams, answers keyed-cache questions over
whole tables, and loads relational or delimited data into partitioned tables.

Every job is a plain DataFrame function; reading and writing live in ``sources`` and
``sinks`` so that batch and streaming code share the same transforms.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
