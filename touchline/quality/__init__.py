"""Data quality checks that gate a refresh, and audits for diagnosing feed issues."""
