"""Column expression helpers. Spark built-ins are used directly wherever they have the required semantics."""
