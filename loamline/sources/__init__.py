"""Input table schemas and decoders for their JSON columns."""
