"""Training, selecting, explaining and saving MLlib models."""
