"""Top-k search by inner product: exact with M-trees, approximate with an adaptive dimension scan."""
