"""Feature preparation, training, tuning and explainability for engagement models."""
