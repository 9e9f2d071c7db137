"""Transfer and sender models, each trained on Spark aggregates of the full dataset."""
