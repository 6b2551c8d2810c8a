"""Model fitting and scoring on Spark: boosted trees (MLlib) and data-parallel networks."""
