"""The jobs as plans: extract, star extracts, load, reports, analytics, deltas."""
