"""Models trained on the stored trips."""
