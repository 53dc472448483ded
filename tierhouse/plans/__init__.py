"""Multi-step pipelines that combine operators, quality gates and persisted tables."""
