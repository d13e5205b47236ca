"""Column expressions for local timestamps, contract names, HTML, CSV text and formatted values."""
