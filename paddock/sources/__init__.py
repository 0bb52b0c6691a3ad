"""Feed specifications, schema discovery, rescue parsing and readers for landed files."""
