"""Zero-shot topic labelling of titles, and the reports built on it."""
