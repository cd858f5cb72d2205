"""End-to-end jobs, launched by the CLI, that read input paths and write output paths."""
