"""Readers of the payment extracts and writers of reports and error files."""
