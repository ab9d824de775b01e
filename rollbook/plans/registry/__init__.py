"""Table maintenance: loading, integrity checks, validated changes, keys and migrations."""
