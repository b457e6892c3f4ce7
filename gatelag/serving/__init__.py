"""Batch scoring and prediction logs for service requests, trip plans and upcoming flights."""
