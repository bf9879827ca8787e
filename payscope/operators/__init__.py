"""DataFrame-to-DataFrame building blocks of the wage jobs."""
