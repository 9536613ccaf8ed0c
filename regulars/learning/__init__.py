"""Model training, tuning and explainability with MLlib."""
