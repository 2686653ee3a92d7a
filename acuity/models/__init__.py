"""Spark ML estimators: feature state, learners and the three-tier cascade."""
