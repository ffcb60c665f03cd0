"""End-to-end ingestion jobs built from the operators."""
