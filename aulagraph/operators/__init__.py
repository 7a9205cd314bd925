"""DataFrame operators: crawl, extraction, loading, reports, graphs, analytics."""
