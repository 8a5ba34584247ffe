"""Multi-step pipelines: bulk load, end-of-term run and export."""
