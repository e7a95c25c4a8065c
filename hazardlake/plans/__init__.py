"""Multi-step loads and dashboard recomputations."""
