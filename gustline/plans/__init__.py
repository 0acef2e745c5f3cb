"""Batch jobs that read stored input, apply operators and write or report the result."""
