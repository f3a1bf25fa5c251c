"""DataFrame -> DataFrame operators over landed documents and processed tables."""
