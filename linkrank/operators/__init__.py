"""DataFrame operators: extraction, graph building, ranking and profiles."""
