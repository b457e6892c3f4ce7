"""MLlib model training: estimators, hyperparameters, experiments and model persistence."""
