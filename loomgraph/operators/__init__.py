"""Graph-building operators: facts, entities, relations, graphs and rendering."""
