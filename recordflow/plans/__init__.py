"""Multi-step jobs: the collection round, the mart refresh and the end-to-end flows."""
