"""DataFrame-in, DataFrame-out steps of the catalogue jobs."""
