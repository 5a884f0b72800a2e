"""DataFrame-to-DataFrame logic: bars, indicators, profiles, benchmarks, macro, quality, stats, datasets, models."""
