"""The team dimension: display codes, and light and dark logos as data URIs."""
