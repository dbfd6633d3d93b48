"""DataFrame -> DataFrame building blocks. All are declarative Spark plans: no Python runs per
row, so Catalyst can prune columns, push filters into scans and pre-aggregate before shuffles."""
