"""Text features, linear classifiers, model evaluation and tuning."""
