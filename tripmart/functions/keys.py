"""Deterministic surrogate keys and hashes for records without a source key."""


def surrogate_key(*columns: str) -> str:
    """Return the lowercase MD5 hex digest of the values joined by ``concat_key_values``."""
    return f"md5({concat_key_values(*columns)})"


def concat_key_values(*columns: str) -> str:
    """Concatenate the values as strings separated by '-', treating nulls as empty strings."""
    parts = ", ".join(f"coalesce(string({name}), '')" for name in columns)
    return f"concat_ws('-', {parts})"


def fingerprint(*values: str) -> str:
    """Return a 64-bit hash of the values. ``xxhash64`` skips nulls, so each value's null flag is hashed too."""
    return f"xxhash64({', '.join(f'{value} IS NULL, {value}' for value in values)})"
