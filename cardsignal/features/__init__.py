"""Feature engineering: transform raw cards and purchases into one feature row per card."""
