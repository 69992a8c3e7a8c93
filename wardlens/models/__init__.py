"""Statistical models of ratings and scores, fitted with Spark aggregates and MLlib."""
