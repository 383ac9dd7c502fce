"""End-to-end batch jobs that read inputs, write to output directories and are safe to rerun after an interruption."""
