"""DataFrame-to-DataFrame building blocks of the trade jobs."""
