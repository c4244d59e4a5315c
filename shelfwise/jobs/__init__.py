"""Batch jobs that read and write caller-specified topics, files and stores."""
