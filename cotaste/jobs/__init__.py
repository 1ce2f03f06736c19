"""End-to-end jobs that read input paths, run the operators and write output paths."""
