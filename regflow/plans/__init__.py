"""Model bundle, whole load jobs and one job per query."""
