"""Census-specific schemas, cleaning rules and bronze, silver and gold layers."""
