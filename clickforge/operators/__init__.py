"""Row operators: expansion, attribute columns, envelope and JSON, delivery."""
