"""Structured Streaming jobs: incremental complaint upserts, a live run-log
summary and cascade scoring of arriving visits."""
