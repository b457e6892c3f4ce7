"""Dashboard tables computed from valid or curated flights.

Each report pre-aggregates on codes and numbers before the shuffle, so hub airports do not cause
data skew, and then joins names to the small aggregated result.
"""
