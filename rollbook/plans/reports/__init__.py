"""Reporting jobs: views, listings, progress, reconciliations, estimates and predictions."""
