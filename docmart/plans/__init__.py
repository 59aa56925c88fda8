"""Multi-step plans: the warehouse, keyed loads, mart builds and data generation."""
