"""DataFrame operations that tolerate heavily skewed keys."""
