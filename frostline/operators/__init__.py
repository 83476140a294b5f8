"""Skew-resistant DataFrame operators that Spark lacks, written so that no hot key is processed by a single task."""
