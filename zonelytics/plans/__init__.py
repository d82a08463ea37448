"""Pipelines that orchestrate multiple jobs: model builds, builds with quality gates and the weekly refresh."""
