"""DataFrame-to-DataFrame operators of the capture, intake, enrichment, totals and sink jobs."""
