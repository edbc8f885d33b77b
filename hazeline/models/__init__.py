"""Statistical models of pollution, fitted and applied with Spark."""
