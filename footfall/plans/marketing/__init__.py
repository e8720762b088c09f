"""Marketing channel performance under several attribution models."""
