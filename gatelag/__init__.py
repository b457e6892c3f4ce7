"""Flight-delay analytics and prediction on Apache Spark."""
