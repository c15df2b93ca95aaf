"""Row-wise column expressions that never trigger a shuffle."""
