"""Models trained on cleaned ratings. Inputs are scanned repeatedly, so pass a materialized table."""
