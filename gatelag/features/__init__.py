"""Feature engineering for validated flights: dataset splits, encoders and named feature sets."""
