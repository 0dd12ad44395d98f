"""End-to-end jobs: documents, facts, merged graphs, exports and rendering."""
