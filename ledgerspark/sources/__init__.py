"""Readers and writers of the landed logs, the stored transfer table and model files."""
