"""Model evaluation metrics.

Every function takes a DataFrame with ``model_name``, the true label ``y`` and ``score``, and evaluates
all models in it at once. Results are exact unless the name indicates an approximation.
"""
