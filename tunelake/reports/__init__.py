"""Batch reports on listening, audiences, sessions and subscriptions."""
