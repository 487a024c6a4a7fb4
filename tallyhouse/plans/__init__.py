"""Pipelines that load the operational source through bronze and silver into the gold star schema."""
