"""Whole jobs: extraction of the clinical tables and the hypertension assessment, written as tables."""
