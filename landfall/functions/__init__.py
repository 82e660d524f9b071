"""Column functions: message decoding, payload packing, UTC calendar and JSON output."""
