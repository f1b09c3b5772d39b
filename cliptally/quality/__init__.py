"""Data quality: generic checks, audits of individual marts and feeds, and the test suite that gates a build."""
