"""Structured Streaming jobs: runners, resumable ingest, keyed state, late-data
classification per micro-batch, sliding top-N and a resumable word count."""
