"""The 17 bronze, silver and gold models, each defined as a DataFrame transformation."""
