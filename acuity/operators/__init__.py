"""DataFrame-to-DataFrame steps of the triage jobs."""
