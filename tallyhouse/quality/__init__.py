"""The data quality gate, model tests and audits of loaded data."""
