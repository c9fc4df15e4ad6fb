"""Graph analytics on accounts linked by postings: components, cycles, paths and centrality."""
