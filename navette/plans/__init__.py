"""The jobs: document builders, business queries, summaries, migration, reports."""
