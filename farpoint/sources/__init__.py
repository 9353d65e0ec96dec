"""Input tables: explicit schemas and raw text feed parsers."""
