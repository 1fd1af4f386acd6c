"""Column-level helpers: business days, exact amounts, text rules, digests, event decoding."""
