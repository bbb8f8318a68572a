"""Statistical models of the tracks. Spark computes features and sufficient statistics over all rows."""
