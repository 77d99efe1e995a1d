"""The four ranking reports as DataFrame transformations, SQL queries, file-based jobs and batched requests."""
