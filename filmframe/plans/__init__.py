"""End-to-end jobs. Each composes operators and writes its tables to an output directory."""
