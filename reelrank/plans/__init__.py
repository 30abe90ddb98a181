"""Models (pure DataFrame functions) and the batch jobs that store them."""
