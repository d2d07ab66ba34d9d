"""Read-only reports for dashboards and pipeline monitoring."""
