"""Runnable jobs: each reads the input tables under a folder, composes operators and
returns the result DataFrame (writing any tables the job is responsible for)."""
