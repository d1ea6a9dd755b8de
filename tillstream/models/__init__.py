"""Models trained on the event history."""
