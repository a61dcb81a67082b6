"""Statistical models of punctuality, fitted with Spark aggregates and MLlib."""
