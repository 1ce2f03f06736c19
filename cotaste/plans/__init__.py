"""Utilities that control how work is partitioned and executed on a cluster."""
