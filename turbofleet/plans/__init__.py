"""Composed jobs: gated Gold refresh, end-to-end pipeline, dashboard."""
