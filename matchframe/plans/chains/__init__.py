"""End-to-end pipelines from landed pages to model inputs, via the intermediate tables written by other jobs."""
