"""End-to-end reports and publishing jobs built from the operators."""
