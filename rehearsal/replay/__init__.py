"""Replay workloads against a target database and store the outcomes."""
