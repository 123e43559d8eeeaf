"""Data quality audits of provider files, keys and values, for issues that lenient parsing and merging would hide."""
