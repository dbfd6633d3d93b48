"""Writers. Every writer replaces earlier output at its path and runs as one Spark job."""
