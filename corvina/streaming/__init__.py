"""Structured Streaming jobs: advisor answers, the benchmark-run summary and
census scoring, each resumable from its checkpoint."""
