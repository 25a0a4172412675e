"""DataFrame-to-DataFrame building blocks: validation, last-record-wins, upserts, rankings."""
