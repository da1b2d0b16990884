"""DataFrame transformations. Missing values are nulls, and rows with a null key are excluded from grouping."""
