"""Ready-to-run jobs and stacked reports."""
