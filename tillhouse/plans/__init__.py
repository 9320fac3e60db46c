"""Multi-step pipelines that build, refresh and reset a warehouse."""
