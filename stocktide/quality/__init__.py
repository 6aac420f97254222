"""Data tests and audits that detect data quality issues and trace them to their source."""
