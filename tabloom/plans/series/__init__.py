"""Time series features for a single long series of weather readings and for per-buyer purchase histories."""
