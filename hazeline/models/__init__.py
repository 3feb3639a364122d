"""Statistical models, fitted with Spark and applied as DataFrame transformations."""
