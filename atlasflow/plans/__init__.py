"""The warehouse's jobs: extract, clean, load, publish and analyse."""
