"""DataFrame-to-DataFrame operators; each is a lazily planned Spark transformation."""
