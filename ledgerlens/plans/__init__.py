"""Multi-step jobs: the end-to-end refresh."""
