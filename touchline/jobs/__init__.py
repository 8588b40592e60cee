"""Restartable batch jobs: each takes DataFrames and an output folder, and writes tables there."""
