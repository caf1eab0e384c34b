"""DataFrame-to-DataFrame steps: validation, enrichment, summaries, reports, merges."""
