"""DataFrame-to-DataFrame operators: series ordering, rankings, transforms,
formatting, sketches and per-partition functions."""
