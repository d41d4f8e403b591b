"""Models fitted on load history: failure risk, durations, prices and upload patterns."""
