"""Sources: archived XML/JSON pages, the catalog, the mapping seed and request planning."""
