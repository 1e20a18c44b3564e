"""Table schemas, reading with schema checks, and committed writes."""
