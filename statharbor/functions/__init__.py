"""Column expressions for numbers, JSON, HTML, URLs, paths, headers and digests."""
