"""Power and wind models, fitted and applied with Spark."""
